"""Request tables: what to fetch, with query parameters as a string map.

Every request is a row ``(request_id, url, params)``. Parameter overrides are
merged so the later value wins; paged sources become one row per page, so the
whole plan of a load is a table that Spark fetches in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.sources.dictionaries import DEFAULT_BASE_URL

LISTING_PATH = "securities.json"
HISTORY_PATH = "history/engines/{engine}/markets/{market}/securities.json"


def override_params(params: Column, overrides: Column) -> Column:
    """``params`` with every key of ``overrides`` replaced or added; the
    override wins, and a key is never duplicated."""
    kept = F.map_filter(params, lambda k, v: ~F.array_contains(F.map_keys(overrides), k))
    return F.map_concat(kept, overrides)


def with_request_id(requests: DataFrame) -> DataFrame:
    """A stable id per request: MD5 of its url and sorted parameters, so a
    replanned load asks for the same rows."""
    entries = F.array_sort(F.map_entries("params"))
    return requests.withColumn("request_id", F.md5(F.concat_ws("|", F.col("url"), F.to_json(entries))))


def listing_wave(loads: DataFrame, page_size: int = 100, wave_width: int = 4, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The page requests of the next wave of each listing load
    ``(load_id, start)``: offsets ``start + page_size * i``."""
    pages = loads.select(
        "load_id",
        F.explode(F.sequence(F.lit(0), F.lit(wave_width - 1))).alias("i"),
        F.col("start").cast("bigint").alias("wave_start"),
    ).withColumn("start", F.col("wave_start") + F.col("i") * F.lit(page_size))
    params = F.create_map(
        F.lit("start"), F.col("start").cast("string"), F.lit("limit"), F.lit(str(page_size))
    )
    return with_request_id(
        pages.select("load_id", "start", F.lit(base_url + LISTING_PATH).alias("url"), params.alias("params"))
    )


def history_url(engine: Column, market: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.format_string(base_url + HISTORY_PATH.replace("{engine}", "%s").replace("{market}", "%s"), engine, market)


def history_probes(days: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One cursor probe per ``(engine, market, trade_date)``: the first page
    of size one, whose cursor block carries the day's total."""
    params = F.create_map(
        F.lit("date"), F.date_format("trade_date", "yyyy-MM-dd"), F.lit("limit"), F.lit("1")
    )
    return with_request_id(
        days.select("engine", "market", "trade_date", history_url(F.col("engine"), F.col("market"), base_url).alias("url"), params.alias("params"))
    )


def history_pages(probed: DataFrame, page_size: int = 100, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Page requests of each probed day ``(engine, market, trade_date,
    total)``: offsets ``0, page_size, ...`` while ``offset <= total``, as the
    source's cursor bound is inclusive. A day without a total plans nothing."""
    starts = F.when(
        F.col("total") >= 0, F.sequence(F.lit(0).cast("bigint"), F.col("total").cast("bigint"), F.lit(page_size).cast("bigint"))
    )
    pages = probed.select("engine", "market", "trade_date", F.explode(starts).alias("start"))
    params = F.create_map(
        F.lit("date"), F.date_format("trade_date", "yyyy-MM-dd"),
        F.lit("start"), F.col("start").cast("string"),
        F.lit("limit"), F.lit(str(page_size)),
    )
    return with_request_id(
        pages.select("engine", "market", "trade_date", "start", history_url(F.col("engine"), F.col("market"), base_url).alias("url"), params.alias("params"))
    )
