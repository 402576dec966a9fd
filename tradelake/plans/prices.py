"""Price series from the stored daily bars: monthly candles and closes adjusted
for dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.session import broadcast_if_small
from tradelake.tables import read_table

# One bar per security, board, currency and month, as SQL.
MONTHLY_CANDLES_SQL = """
select secid, boardid, currencyid, cast(date_trunc('month', tradedate) as date) as month,
       arg_min(open, tradedate) filter (where open is not null) as open, max(high) as high, min(low) as low,
       arg_max(close, tradedate) filter (where close is not null) as close,
       sum(numtrades) as numtrades, sum(volume) as volume, sum(value) as value,
       cast(count(distinct tradedate) filter (where numtrades > 0) as int) as trading_days
from securities_hist group by all
"""


def candles(bars: DataFrame) -> DataFrame:
    """One bar per security, board, currency and calendar month of ``bars``.

    Each price ignores nulls on its own: a month opens with the first open it
    has and closes with the last close. Everything is combined before the
    shuffle; the trading days are the bits of one number per month.
    """
    trading_day = F.when(F.col("numtrades") > 0, F.call_function("shiftleft", F.lit(1), F.dayofmonth("tradedate") - 1))
    return bars.groupBy("secid", "boardid", "currencyid", F.trunc("tradedate", "month").alias("month")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("tradedate"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("tradedate"))).alias("close"),
        *(F.sum(name).alias(name) for name in ("numtrades", "volume", "value")),
        F.coalesce(F.bit_count(F.bit_or(trading_day)), F.lit(0)).cast("int").alias("trading_days"),
    )


def monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily bars condensed to months."""
    return candles(read_table(spark, data_dir, "securities_hist"))


# Closes on the primary board times the factors of all later dividends, as SQL.
ADJUSTED_HISTORY_SQL = """
with bars as (
  select h.secid, h.tradedate, h.close
  from securities_hist h join securities_dict s on s.secid = h.secid and s.primary_boardid = h.boardid
  where h.close is not null
), dividends as (
  select secid, dividend_record_date as record_date, dividend_value from finam_divs
  qualify row_number() over (partition by secid, dividend_record_date
                             order by coalesce(sys_updated, sys_created) desc, dividend_value desc) = 1
), factors as (
  select d.secid, d.record_date,
         case when b.close > 0 and d.dividend_value < b.close
              then 1 - cast(d.dividend_value as double) / cast(b.close as double) else 1 end as factor
  from dividends d asof join bars b on b.secid = d.secid and b.tradedate <= d.record_date
  where d.record_date < (select max(tradedate) from bars l where l.secid = d.secid)
)
select b.secid, b.tradedate, b.close, coalesce(product(f.factor), 1) as factor,
       cast(b.close as double) * coalesce(product(f.factor), 1) as adjusted_close
from bars b left join factors f on f.secid = b.secid and f.record_date >= b.tradedate
group by b.secid, b.tradedate, b.close
"""


def adjusted_closes(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """``bars`` (secid, tradedate, close) with the close adjusted for the
    dividends that were paid since.

    A dividend lowers every close up to its record date by its share of the
    last close up to then. Of several amounts for one record date the one
    written last counts. Dividends without a bar on both sides change nothing,
    so the latest close of a security stays as it is.
    """
    written = F.struct(F.coalesce("sys_updated", "sys_created"), "dividend_value")
    paid = dividends.groupBy("secid", F.col("dividend_record_date").alias("day")).agg(
        F.max_by("dividend_value", written).alias("dividend")
    )
    # Bars and dividends of a security in one timeline: a bar comes before the
    # dividend of its day. There is one bar a day, so a timeline is short.
    events = bars.withColumnRenamed("tradedate", "day").unionByName(paid, allowMissingColumns=True)
    own = Window.partitionBy("secid")
    is_dividend = F.col("dividend").isNotNull()
    close = F.last("close", ignorenulls=True).over(own.orderBy("day", is_dividend)).cast("double")
    last_bar = F.max(F.when(F.col("close").isNotNull(), F.col("day"))).over(own)
    left = 1 - F.col("dividend").cast("double") / F.col("_close")
    counts = is_dividend & (F.col("day") < F.col("_last_bar")) & (F.col("_close") > 0) & (left > 0)
    factors = events.withColumns({"_close": close, "_last_bar": last_bar}).withColumn("_factor", F.when(counts, left).otherwise(1.0))
    since = own.orderBy(F.desc("day"), F.desc(is_dividend)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        factors.withColumn("factor", F.product("_factor").over(since))
        .filter("close is not null")
        .select("secid", F.col("day").alias("tradedate"), "close", "factor", (F.col("close").cast("double") * F.col("factor")).alias("adjusted_close"))
    )


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closes of every security on its primary board, adjusted for dividends."""
    boards = read_table(spark, data_dir, "securities_dict").select("secid", F.col("primary_boardid").alias("boardid"))
    bars = read_table(spark, data_dir, "securities_hist").filter("close is not null").select("secid", "boardid", "tradedate", "close")
    primary = bars.join(broadcast_if_small(boards), ["secid", "boardid"]).select("secid", "tradedate", "close")
    return adjusted_closes(primary, read_table(spark, data_dir, "finam_divs"))
