"""Securities listing jobs: replay paged loads, type and check their rows,
and merge them into ``securities_dict``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.operators.quality import bind, cell, split_valid
from tradelake.operators.upsert import collapse_loads, insert_all, keyed_upsert, latest_per_key, truncate_reload
from tradelake.plans.store import write_quarantine, write_table
from tradelake.session import new_run_dir
from tradelake.sources import listing
from tradelake.sources.requests import listing_wave
from tradelake.tables import SECURITIES, read_table

KEY = ["secid"]


def latest_fetch_time(df: DataFrame, col: str = "fetched_at") -> dt.datetime:
    """The batch time of a run: the newest fetch it processes, so a rerun
    over the same input stamps the same times."""
    value = df.agg(F.max(col)).first()[0]
    return value or dt.datetime(1970, 1, 1)


def replay(security_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded responses, per-load scan outcome)."""
    responses = listing.listing_responses(security_pages).cache()
    return responses, listing.offset_paged_scan(responses)


def checked_rows(responses: DataFrame, loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, rejected rows) of the waves the given loads keep."""
    rows = listing.kept_rows(responses, loads)
    valid, rejected = split_valid(rows, SECURITIES)
    typed = valid.select("load_id", "first_fetched_at", "start", "pos", *bind("cells", SECURITIES))
    # Repeated copies of a page repeat its rejects; they are few and compact.
    return typed, rejected.dropDuplicates(["request_id", "pos"])


def load_securities_frames(
    security_pages: DataFrame, stored: DataFrame, batch_ts: dt.datetime, truncate: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(new securities_dict, rejected rows) after applying every complete load
    in fetch order; ``truncate`` starts from an empty table."""
    responses, scan = replay(security_pages)
    good = listing.complete_loads(scan)
    typed, rejected = checked_rows(responses, good)
    winners = collapse_loads(
        typed, KEY, [F.col("first_fetched_at"), F.col("load_id")], [F.col("start"), F.col("pos")]
    ).drop("load_id", "first_fetched_at", "start", "pos")
    if truncate:
        return insert_all(stored, winners, KEY, batch_ts), rejected
    return keyed_upsert(stored, winners, KEY, batch_ts), rejected


def latest_complete_source(security_pages: DataFrame) -> DataFrame:
    """Rows of the newest complete listing load: 14 cells, a secid, bound by
    position, the last (start, pos) winning per secid."""
    responses, scan = replay(security_pages)
    newest = listing.complete_loads(scan).agg(
        F.max_by("load_id", F.struct("first_fetched_at", "load_id")).alias("load_id")
    ).filter(F.col("load_id").isNotNull())
    rows = listing.kept_rows(responses, scan.join(newest, "load_id", "left_semi"))
    rows = rows.filter((F.size("cells") == len(SECURITIES.columns)) & cell(F.col("cells"), 0).isNotNull())
    typed = rows.select("start", "pos", *bind("cells", SECURITIES))
    return latest_per_key(typed, KEY, [F.col("start"), F.col("pos")]).drop("start", "pos")


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the landing and stored tables.


# Rows of every good listing page with their place, as SQL.
PAGE_UNION_SQL = """
with r as (
  select * from security_pages qualify row_number() over (partition by request_id order by fetched_at) = 1
), good as (
  select load_id, start, json_extract(body, '$.securities.data') as data
  from r
  where error is null and body is not null and json_valid(body)
    and json_type(json_extract(body, '$.securities.data')) = 'ARRAY'
), positioned as (
  select load_id, start, data, unnest(range(cast(json_array_length(data) as bigint))) as pos from good
)
select load_id, start, cast(pos as integer) as pos,
       json_extract_string(data, '$[' || pos || '][0]') as secid,
       cast(json_array_length(json_extract(data, '$[' || pos || ']')) as integer) as width
from positioned
"""


def page_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every good listing page in request order, duplicates kept."""
    return listing.page_union(listing.listing_responses(read_table(spark, data_dir, "security_pages")))


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per listing wave."""
    return listing.fetch_summary(listing.listing_responses(read_table(spark, data_dir, "security_pages")))


def offset_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each recorded listing load stops, and whether it failed."""
    _, scan = replay(read_table(spark, data_dir, "security_pages"))
    return scan.drop("first_fetched_at")


def keyed_upsert_latest(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """securities_dict after merging the newest complete listing load."""
    pages = read_table(spark, data_dir, "security_pages")
    stored = read_table(spark, data_dir, "securities_dict")
    ts = batch_ts or latest_fetch_time(pages)
    return keyed_upsert(stored, latest_complete_source(pages), KEY, ts)


def truncate_reload_latest(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """securities_dict replaced by the newest complete listing load, written
    only when such a load exists; otherwise the stored table is kept."""
    pages = read_table(spark, data_dir, "security_pages")
    stored = read_table(spark, data_dir, "securities_dict")
    ts = batch_ts or latest_fetch_time(pages)
    _, scan = replay(pages)
    has_complete = listing.complete_loads(scan).limit(1).count() > 0
    result = truncate_reload(stored, latest_complete_source(pages) if has_complete else None, KEY, ts)
    out = new_run_dir(spark, "truncate_reload")
    write_table(result, f"{out}/securities_dict")
    return spark.read.parquet(f"{out}/securities_dict")


def load_securities(
    spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None, truncate: bool = False
) -> DataFrame:
    """Replay every listing load, quarantine bad rows, and write the merged
    securities_dict as a new version only after all loads were replayed."""
    pages = read_table(spark, data_dir, "security_pages")
    stored = read_table(spark, data_dir, "securities_dict")
    ts = batch_ts or latest_fetch_time(pages)
    result, rejected = load_securities_frames(pages, stored, ts, truncate)
    out = new_run_dir(spark, "load_securities")
    write_quarantine(
        rejected.select("request_id", "load_id", "start", "pos", "cells", "reasons"), f"{out}/quarantine/securities_dict"
    )
    write_table(result, f"{out}/securities_dict")
    return spark.read.parquet(f"{out}/securities_dict")


# The next four pages of loads whose last wave is whole and good, as SQL.
NEXT_WAVE_REQUESTS_SQL = """
with r as (
  select load_id, start, start // 400 as wave,
         case when error is null and json_valid(body)
              then coalesce(json_array_length(json_extract(body, '$.securities.data')), 0) > 0 else false end as good
  from (select * from security_pages union all select * from open_listing_pages)
), waves as (
  select load_id, wave, count(distinct start) filter (where start % 100 = 0) as pages, bool_and(good) as good
  from r group by load_id, wave
), last as (
  select load_id, wave from (select * from waves qualify wave = max(wave) over (partition by load_id))
  where pages = 4 and good
)
select load_id, cast((wave + 1) * 400 + i * 100 as bigint) as start, 100 as page_limit,
       'https://api.exchange.invalid/iss/securities.json' as url
from last, range(4) t(i)
"""


def next_wave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page requests that continue each unfinished listing load: a load
    goes on while its last wave is complete and holds no empty or failed page."""
    pages = read_table(spark, data_dir, "security_pages").unionByName(read_table(spark, data_dir, "open_listing_pages"))
    waves = listing.listing_responses(pages).groupBy("load_id", "wave").agg(
        F.countDistinct(F.when(F.col("start") % listing.PAGE_SIZE == 0, F.col("start"))).alias("pages"),
        F.bool_and(F.col("status") == "ok").alias("good"),
    )
    last = latest_per_key(waves, ["load_id"], [F.col("wave")]).filter(F.col("good") & (F.col("pages") == listing.WAVE_WIDTH))
    span = listing.PAGE_SIZE * listing.WAVE_WIDTH
    wave = listing_wave(last.select("load_id", ((F.col("wave") + 1) * span).alias("start")), listing.PAGE_SIZE, listing.WAVE_WIDTH)
    return wave.select("load_id", "start", F.lit(listing.PAGE_SIZE).alias("page_limit"), "url")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities added, dropped and changed from one complete listing to the
    next: one row per added or dropped security and per changed column."""
    responses, scan = replay(read_table(spark, data_dir, "security_pages"))
    loads = listing.complete_loads(scan)
    typed, _ = checked_rows(responses, loads)
    rows = latest_per_key(typed.drop("first_fetched_at"), ["load_id", *KEY], [F.col("start"), F.col("pos")])
    columns = [c.name for c in SECURITIES.columns if c.name not in KEY]
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    rows = rows.select("load_id", *KEY, values.alias("new"))
    # One row per load, so a single ordered window over them stays small.
    in_order = Window.orderBy("first_fetched_at", "load_id")
    follows = loads.select("load_id", F.lag("load_id").over(in_order).alias("previous_load_id")).filter("previous_load_id is not null")
    later = rows.join(F.broadcast(follows), "load_id")
    earlier = rows.withColumnsRenamed({"load_id": "previous_load_id", "new": "old"}).join(F.broadcast(follows), "previous_load_id")
    both = later.join(earlier, ["load_id", "previous_load_id", *KEY], "full_outer")
    pairs = F.zip_with(
        "new", "old", lambda new, old: F.struct(new["name"].alias("column_name"), old["value"].alias("old_value"), new["value"].alias("new_value"))
    )
    changed = F.filter(pairs, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    whole_row = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    return both.select(
        "load_id", "previous_load_id", *KEY, change.alias("change"),
        F.inline(F.when(change == "changed", changed).otherwise(whole_row)),
    )
