"""Reads of the stored tables: screens, screened history and dividends,
interval scans and the dictionary shape of a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators.screens import MAIN_BOARD_SHARES, Screen, distinct_keys as screen_keys, security_screen as screen
from tradelake.session import broadcast_if_small
from tradelake.tables import read_table

NONQUAL_SHARES_SQL = """
select * from securities_dict
where is_traded = 1 and "group" = 'stock_shares' and primary_boardid = 'TQBR'
"""
SECURITY_SCREEN_SQL = """
select secid, shortname, type, "group" from securities_dict
where is_traded = 1 and "group" = 'stock_ppif' and primary_boardid = 'ETFB'
"""
DISTINCT_KEYS_SQL = """
select distinct secid from securities_dict
where is_traded = 1 and "group" = 'stock_shares' and primary_boardid = 'TQBR' and secid is not null
"""
SCREEN_DIVIDENDS_SQL = """
select d.secid, s.shortname, d.dividend_record_date, d.dividend_value, d.rate
from finam_divs d
join securities_dict s on s.secid = d.secid
where s.is_traded = 1 and s."group" = 'stock_shares' and s.primary_boardid = 'TQBR'
"""
SCREEN_HISTORY_SQL = """
select h.secid, h.tradedate, h.close, h.volume, h.value
from securities_hist h
join (select distinct secid, primary_boardid from securities_dict
      where is_traded = 1 and "group" = 'stock_shares' and primary_boardid = 'TQBR') s
  on s.secid = h.secid and s.primary_boardid = h.boardid
where h.tradedate >= date '2024-01-01'
"""
SECURITY_INTERVAL_SCAN_SQL = """
select distinct h.secid, h.boardid, h.tradedate, h.close, h.volume, h.value
from securities_hist h
where h.secid in (select secid from securities_dict where type = 'preferred_share')
  and h.tradedate between date '2023-01-01' and date '2023-06-30'
"""


def nonqual_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored securities that are traded shares on the main board; the same
    filter is registered as the ``nonqual_shares`` view."""
    df = screen(read_table(spark, data_dir, "securities_dict"), MAIN_BOARD_SHARES)
    df.createOrReplaceTempView("nonqual_shares")
    return df


def security_screen(
    spark: SparkSession, data_dir: str, screen_args: Screen = Screen(1, "stock_ppif", "ETFB")
) -> DataFrame:
    """Securities passing a screen given as parameters (here: traded fund units
    on the fund board)."""
    return screen(read_table(spark, data_dir, "securities_dict"), screen_args).select(
        "secid", "shortname", "type", "group"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct secids of the default dividend screen."""
    return screen_keys(read_table(spark, data_dir, "securities_dict"))


def screen_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dividends of screened securities, with their short names."""
    screened = screen(read_table(spark, data_dir, "securities_dict")).select("secid", "shortname").dropDuplicates(["secid"])
    divs = read_table(spark, data_dir, "finam_divs")
    return divs.join(broadcast_if_small(screened), "secid").select(
        "secid", "shortname", "dividend_record_date", "dividend_value", "rate"
    )


HISTORY_SINCE = dt.date(2024, 1, 1)


def screen_history(spark: SparkSession, data_dir: str, since: dt.date = HISTORY_SINCE) -> DataFrame:
    """Daily bars of screened shares on their primary board since ``since``.

    The date filter reaches the Parquet scan; the screened set is a bounded
    dimension broadcast after a size check.
    """
    screened = (
        screen(read_table(spark, data_dir, "securities_dict"))
        .select("secid", F.col("primary_boardid").alias("boardid"))
        .dropDuplicates(["secid", "boardid"])
    )
    bars = read_table(spark, data_dir, "securities_hist").filter(F.col("tradedate") >= F.lit(since))
    return bars.join(broadcast_if_small(screened), ["secid", "boardid"]).select(
        "secid", "tradedate", "close", "volume", "value"
    )


def interval_requests(securities: DataFrame, begin: dt.date, end: dt.date, security_type: str) -> DataFrame:
    """Stand-in requests: every security of one type over one date interval."""
    return (
        securities.filter(F.col("type") == F.lit(security_type))
        .select("secid", F.lit(begin).alias("begin"), F.lit(end).alias("end"))
        .distinct()
    )


def interval_scan(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored bars of each requested security between its two dates,
    inclusive, on all boards; a repeated request gives each bar once."""
    matched = history.join(broadcast_if_small(requests), "secid").filter(
        F.col("tradedate").between(F.col("begin"), F.col("end"))
    )
    return matched.select("secid", "boardid", "tradedate", "close", "volume", "value").dropDuplicates(
        ["secid", "boardid", "tradedate"]
    )


def security_interval_scan(
    spark: SparkSession,
    data_dir: str,
    begin: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2023, 6, 30),
    security_type: str = "preferred_share",
) -> DataFrame:
    """History of every preferred share over the first half of 2023."""
    requests = interval_requests(read_table(spark, data_dir, "securities_dict"), begin, end, security_type)
    history = read_table(spark, data_dir, "securities_hist").filter(
        F.col("tradedate").between(F.lit(begin), F.lit(end))
    )
    return interval_scan(history, requests)


def table_scan(spark: SparkSession, data_dir: str, table: str = "securities_dict") -> DataFrame:
    """A stored table read with its declared schema, each row also as one JSON
    object with NULLs kept, the dictionary shape the service hands out."""
    df = read_table(spark, data_dir, table)
    members = [iso_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name) for f in df.schema.fields]
    as_json = F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
    return df.select("secid", as_json.alias("row_json"))


def iso_text(ts):
    """ISO 8601 text of a timestamp: seconds, plus microseconds when not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


# Each dividend with the last close of the share's main board, as SQL.
DIVIDEND_YIELDS_SQL = """
with prices as (
  select h.secid, h.tradedate, h.close
  from securities_hist h join securities_dict s on s.secid = h.secid and s.primary_boardid = h.boardid
  where h.close is not null
)
select d.secid, d.dividend_record_date, d.dividend_value, d.rate, p.tradedate as price_date, p.close,
       case when p.close != 0 then 100 * cast(d.dividend_value as double) / cast(p.close as double) end as yield_percent
from finam_divs d asof left join prices p on p.secid = d.secid and p.tradedate <= d.dividend_record_date
"""


def dividend_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored dividend in relation to the last close on the share's main
    board up to the record date."""
    dividends = read_table(spark, data_dir, "finam_divs").drop("sys_created", "sys_updated")
    boards = read_table(spark, data_dir, "securities_dict").select("secid", F.col("primary_boardid").alias("boardid"))
    boards = boards.join(dividends.select("secid").distinct(), "secid", "left_semi")
    bars = read_table(spark, data_dir, "securities_hist").select("secid", "boardid", "tradedate", "close")
    prices = bars.filter("close is not null").join(broadcast_if_small(boards), ["secid", "boardid"])
    # Prices and dividends of a share in one timeline: a price comes before the
    # dividends of its day. A share has one price per day, so its timeline is short.
    dated = prices.select("secid", F.col("tradedate").alias("day"), F.struct("tradedate", "close").alias("price"))
    events = dated.unionByName(
        dividends.select("secid", F.col("dividend_record_date").alias("day"), F.struct(*dividends.columns).alias("dividend")),
        allowMissingColumns=True,
    )
    timeline = Window.partitionBy("secid").orderBy("day", F.col("dividend").isNotNull())
    priced = events.withColumn("price", F.last("price", ignorenulls=True).over(timeline)).filter("dividend is not null")
    close = F.col("price.close")
    yield_percent = F.when(close != 0, F.lit(100.0) * F.col("dividend.dividend_value").cast("double") / close.cast("double"))
    return priced.select("dividend.*", F.col("price.tradedate").alias("price_date"), close.alias("close"), yield_percent.alias("yield_percent"))
