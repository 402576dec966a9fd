"""Sending a table of requests and landing each raw response as a row.

Fetching has side effects, so concurrency is bounded explicitly: the request
table is spread over ``partitions`` tasks and each task runs at most
``threads`` requests at once, with a timeout per request. Speculative
execution should stay off for such a stage (see ``tradelake.session``).
Responses are landed as rows before any decoding, so a recomputed plan never
fetches again.

The transport is pluggable: a function ``(url, params, timeout) -> body``
that raises on failure. Offline, a recorded-response table stands in for the
service and the fetch becomes a join to it.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.upsert import latest_per_key
from tradelake.session import path_exists

# Shipped to executors by value, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "request_id string, url string, params map<string,string>, body string, error string, fetched_at timestamp_ntz"
# Requests whose responses are written before more are sent.
SENT_AT_ONCE = 10_000
Transport = Callable[[str, dict, float], str]


def urllib_transport(url: str, params: dict, timeout: float) -> str:
    """GET ``url`` with ``params`` as the query string; the body as text."""
    query = urllib.parse.urlencode(params or {})
    full = f"{url}?{query}" if query else url
    with urllib.request.urlopen(full, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def http_fetch(
    requests: DataFrame,
    transport: Transport = urllib_transport,
    partitions: int = 8,
    threads: int = 4,
    timeout: float = 30.0,
) -> DataFrame:
    """One row per request ``(request_id, url, params)``: its body, or the
    error text when the call failed. A task holds a few bodies per thread."""
    held = 4 * threads

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def call(row):
            try:
                return transport(row["url"], dict(row["params"] or {}), timeout), None
            except Exception as exc:  # every failure becomes a row with its reason
                return None, repr(exc)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                # A few responses at a time leave the task before the next are fetched.
                for i in range(0, len(pdf), held):
                    out = pdf.iloc[i : i + held][["request_id", "url", "params"]].copy()
                    results = list(pool.map(call, out.to_dict("records")))
                    out["body"] = [r[0] for r in results]
                    out["error"] = [r[1] for r in results]
                    out["fetched_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    yield out

    src = requests.select("request_id", "url", "params").repartition(partitions, "request_id")
    return src.mapInPandas(fetch_batches, RESPONSE_SCHEMA)


def land_responses(
    requests: DataFrame, service: Callable[[DataFrame], DataFrame], path: str, at_once: int = SENT_AT_ONCE
) -> DataFrame:
    """Send ``requests`` through ``service`` and keep the raw responses at ``path``.

    About ``at_once`` requests are sent and their responses written before the
    next ones. The folder is also the journal of what was answered: a load that
    is started again with it, as after a crash, sends only the rest. Returns
    all responses of the folder.
    """
    spark = requests.sparkSession
    if path_exists(spark, path):
        answered = spark.read.parquet(path).select("request_id")
        requests = requests.join(answered, "request_id", "left_anti")
    slices = -(-requests.count() // at_once)
    if not slices and not path_exists(spark, path):
        slices = 1  # no request at all still leaves a folder with the columns
    for i in range(slices):
        part = requests.filter(F.pmod(F.xxhash64("request_id"), F.lit(slices)) == i)
        service(part).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def replay_fetch(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """The offline transport: each request answered by the newest recorded
    response for its url; a request nobody recorded gets an error row."""
    newest = latest_per_key(
        recorded.select("url", "body", "error", "fetched_at"), ["url"], [F.col("fetched_at")]
    )
    joined = requests.join(newest, "url", "left")
    return joined.select(
        "request_id",
        "url",
        "params",
        "body",
        F.when(F.col("fetched_at").isNull(), F.lit("no recorded response")).otherwise(F.col("error")).alias("error"),
        "fetched_at",
    )
