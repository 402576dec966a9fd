"""Loads that fetch: ask the exchange for pages, land the raw responses, then
load them.

The service is a function from a table of requests to the same table with
``body``, ``error`` and ``fetched_at``. ``live`` calls it over the network;
the ``recorded_*`` functions answer from landed responses, to repeat a load.

A load works in a new folder unless given one. Started again with the folder of
a load that crashed, it sends only the requests that have no response there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.quality import bind, split_valid
from tradelake.operators.upsert import keyed_upsert, latest_per_key, truncate_reload
from tradelake.plans.dictionaries import (
    PARENT_COLUMNS,
    dictionary_tables,
    empty_table,
    merge_dictionaries,
    union_tables,
    write_tables,
)
from tradelake.plans.history import KEY as HISTORY_KEY
from tradelake.plans.history import merge_history, stored_history
from tradelake.plans.store import MONTH, write_months, write_quarantine, write_table
from tradelake.session import broadcast_if_small, new_run_dir
from tradelake.sources import dictionaries as dicts
from tradelake.sources import history as hist
from tradelake.sources import listing
from tradelake.sources.fetch import Transport, http_fetch, land_responses, urllib_transport
from tradelake.sources.requests import history_pages, history_probes, listing_wave
from tradelake.tables import DICTIONARIES, HISTORY, SECURITIES, read_table

Service = Callable[[DataFrame], DataFrame]
MARKETS = (("stock", "shares"), ("stock", "bonds"))


def live(transport: Transport = urllib_transport) -> Service:
    """The exchange itself, through ``transport``."""

    def answer(requests: DataFrame) -> DataFrame:
        return requests.join(http_fetch(requests, transport).drop("url", "params"), "request_id")

    return answer


def _recorded(responses: DataFrame, key: list[str]) -> Service:
    newest = latest_per_key(
        responses.select(*key, "fetched_at", F.col("request_id").alias("recorded_id"), "body", "error"),
        key,
        [F.col("fetched_at"), F.col("recorded_id")],
    ).withColumnsRenamed({k: f"recorded_{k}" for k in key})

    def answer(requests: DataFrame) -> DataFrame:
        same = [F.col(k).eqNullSafe(F.col(f"recorded_{k}")) for k in key]
        error = F.when(F.col("fetched_at").isNull(), F.lit("no recorded response")).otherwise(F.col("error"))
        return requests.join(newest, same, "left").withColumn("error", error).drop("recorded_id", *[f"recorded_{k}" for k in key])

    return answer


def recorded_listing(pages: DataFrame) -> Service:
    """Answers listing requests by the newest good response with their start."""
    good = listing.listing_responses(pages).filter(~F.col("failed"))
    return _recorded(good, ["start"])


def recorded_history(pages: DataFrame) -> Service:
    """Answers history requests by the newest response for their market, day,
    block and start."""
    return _recorded(pages, ["engine", "market", "trade_date", "root", "start"])


def listing_load(spark: SparkSession, service: Service, landing: str, start: int = 0) -> tuple[DataFrame, str | None]:
    """(all landed responses, the first error) of a listing load that asks for
    wave after wave until one holds an empty page or a request fails."""
    waves, wave = None, listing.PAGE_SIZE * listing.WAVE_WIDTH
    while True:
        requests = listing_wave(spark.range(1).select(F.lit(0).alias("load_id"), F.lit(start).alias("start")))
        landed = listing.listing_responses(land_responses(requests, service, f"{landing}/start={start}"))
        waves = landed if waves is None else waves.unionByName(landed)
        pages = landed.select("status", "error", "start").orderBy("start").collect()
        failed = [page for page in pages if page["status"] == "failed"]
        if failed:
            return waves, failed[0]["error"] or f"no listing page at {failed[0]['start']}"
        if any(page["status"] == "empty" for page in pages):
            return waves, None
        start += wave


def fetch_securities(
    spark: SparkSession,
    data_dir: str,
    service: Service | None = None,
    start: int = 0,
    truncate: bool = False,
    batch_ts: dt.datetime = dt.datetime(2025, 1, 15),
    folder: str | None = None,
) -> DataFrame:
    """Fetch the securities listing and merge it into the stored table, or
    replace that with ``truncate``. A failed request leaves the table as it is.
    Without a ``service``, the recorded pages of the data folder answer."""
    service = service or recorded_listing(read_table(spark, data_dir, "security_pages"))
    stored = read_table(spark, data_dir, "securities_dict")
    out = folder or new_run_dir(spark, "fetch_securities")
    responses, error = listing_load(spark, service, f"{out}/landing", start)
    if error is not None:
        return stored
    rows = responses.select("request_id", "start", F.posexplode("rows").alias("pos", "cells"))
    valid, rejected = split_valid(rows, SECURITIES)
    write_quarantine(rejected, f"{out}/quarantine/securities_dict")
    newest = latest_per_key(
        valid.select("start", "pos", *bind("cells", SECURITIES)), ["secid"], [F.col("start"), F.col("pos")]
    ).drop("start", "pos")
    merge = truncate_reload if truncate else keyed_upsert
    write_table(merge(stored, newest, ["secid"], batch_ts), f"{out}/securities_dict")
    return spark.read.parquet(f"{out}/securities_dict")


def recorded_dictionaries(pages: DataFrame) -> Service:
    """Answers dictionary requests by the newest good response for their url."""
    return _recorded(dicts.dictionary_responses(pages).filter(~F.col("failed")), ["url"])


def dictionary_load(
    spark: SparkSession, service: Service, landing: str, base_url: str = dicts.DEFAULT_BASE_URL
) -> tuple[DataFrame, str | None]:
    """(all landed responses, the first error) of a dictionary load.

    It goes down level by level: types, groups and engines; the markets of the
    engines just fetched; the boards of the markets just fetched. Names make
    requests exactly as received, but rows that the tables reject make none.
    The load stops at the first level with a failed request.
    """
    requests, landed = dicts.fixed_requests(spark, base_url), None
    for level in ("engines", "markets", "boards"):
        asked = requests.select(
            F.md5("url").alias("request_id"), F.lit(0).cast("bigint").alias("load_id"), "*",
            F.create_map().cast("map<string,string>").alias("params"),
        )
        answers = land_responses(asked, service, f"{landing}/{level}")
        landed = answers if landed is None else landed.unionByName(answers)
        responses = dicts.dictionary_responses(answers)
        failed = responses.filter("failed").orderBy("url").select("url", "error").first()
        if failed is not None:
            return landed, failed["error"] or f"no {level} block from {failed['url']}"
        if level == "boards":
            return landed, None
        parents, spec = PARENT_COLUMNS.get(level, []), DICTIONARIES[level]
        rows = responses.filter(F.col("root") == level).select("fetched_at", *parents, F.posexplode("rows").alias("pos", "cells"))
        valid, _ = split_valid(rows, spec, parents)
        found = latest_per_key(
            valid.select("fetched_at", "pos", *parents, *bind("cells", spec)), list(spec.key), [F.col("fetched_at"), F.col("pos")]
        )
        if level == "engines":
            requests = dicts.market_requests(found.select(F.col("name").alias("engine")), base_url)
        else:
            requests = dicts.board_requests(found.select("engine", F.col("name").alias("market")), base_url)


def fetch_dictionaries(
    spark: SparkSession,
    data_dir: str,
    service: Service | None = None,
    stored: dict[str, DataFrame] | None = None,
    batch_ts: dt.datetime = dt.datetime(2025, 1, 15),
    folder: str | None = None,
) -> DataFrame:
    """Fetch the five dictionary tables and merge them into the ``stored`` ones
    (by default empty), returned in one frame tagged by table. If any request
    fails, all tables stay as they are. Without a ``service``, the recorded
    responses of the data folder answer."""
    service = service or recorded_dictionaries(read_table(spark, data_dir, "ref_pages"))
    stored = stored or {name: empty_table(spark, spec) for name, spec in DICTIONARIES.items()}
    out = folder or new_run_dir(spark, "fetch_dictionaries")
    responses, error = dictionary_load(spark, service, f"{out}/landing")
    if error is not None:
        return union_tables(stored)
    new, rejected = dictionary_tables(responses, batch_ts)
    for name, rows in rejected.items():
        write_quarantine(rows, f"{out}/quarantine/{name}")
    return write_tables(merge_dictionaries(new, stored, batch_ts), out)


def calendar(spark: SparkSession, markets: Iterable[tuple[str, str]], first: dt.date, last: dt.date) -> DataFrame:
    """Every day from ``first`` to ``last`` for each (engine, market)."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    return spark.createDataFrame(list(markets), "engine string, market string").select("*", days.alias("trade_date"))


def fetch_history(
    spark: SparkSession,
    data_dir: str,
    service: Service | None = None,
    markets: Iterable[tuple[str, str]] = MARKETS,
    first: dt.date = dt.date(2022, 1, 1),
    last: dt.date = dt.date(2025, 1, 10),
    batch_ts: dt.datetime = dt.datetime(2025, 1, 15),
    folder: str | None = None,
) -> DataFrame:
    """Fetch daily history and merge it into the stored table.

    Every market day is probed for its total, then the pages that this implies
    are fetched. A day with a failed response writes nothing and is listed with
    its error. Without a ``service``, the recorded pages of the data folder
    answer."""
    service = service or recorded_history(read_table(spark, data_dir, "history_pages"))
    out = folder or new_run_dir(spark, "fetch_history")
    day = ["engine", "market", "trade_date"]

    def fetched(requests: DataFrame, root: str, name: str) -> DataFrame:
        asked = requests.withColumn("root", F.lit(root)).withColumn("trade_date", F.col("trade_date").cast("string"))
        return hist.history_responses(land_responses(asked, service, f"{out}/landing/{name}")).drop("trade_date").withColumnRenamed("day", "trade_date")

    probe_requests = history_probes(calendar(spark, markets, first, last)).withColumn("start", F.lit(None).cast("bigint"))
    total = F.try_element_at(F.try_element_at("rows", F.lit(1)), F.lit(2)).try_cast("bigint")
    probes = fetched(probe_requests, hist.PROBE_ROOT, "probes").withColumn("total", F.when(~F.col("failed"), total))
    pages = fetched(history_pages(probes.filter("total is not null")), hist.PAGE_ROOT, "pages")

    failures = probes.filter("total is null").select(*day, "start", "error").unionByName(
        pages.filter("failed").select(*day, "start", "error")
    )
    failed_days = failures.groupBy(*day).agg(F.min_by("error", F.coalesce("start", F.lit(-1))).alias("error_message"))
    failed_days.write.mode("overwrite").parquet(f"{out}/failed_days")
    failed_days = spark.read.schema(failed_days.schema).parquet(f"{out}/failed_days")

    # One row per failed day, so this side is small next to the pages.
    good = pages.join(broadcast_if_small(failed_days.select(*day)), day, "left_anti")
    rows = good.select("request_id", *day, "start", F.posexplode("rows").alias("pos", "cells"))
    valid, rejected = split_valid(rows, HISTORY)
    write_quarantine(rejected, f"{out}/quarantine/securities_hist")
    place = F.struct("trade_date", "market", "start", "pos").alias("place")
    winners = latest_per_key(valid.select(place, *bind("cells", HISTORY)), HISTORY_KEY, [F.col("place")]).drop("place")

    stored, store = read_table(spark, data_dir, "securities_hist"), f"{out}/securities_hist"
    merged, _ = merge_history(stored_history(spark, store, stored), winners, batch_ts)
    write_months(merged, store)
    return stored_history(spark, store, stored).drop(MONTH)
