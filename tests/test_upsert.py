"""Keyed merges: inserts, overwrites with nulls, audit times, ordered loads."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake.operators.upsert import collapse_loads, insert_all, keyed_upsert

TARGET = "k string, v string, w int, sys_created timestamp_ntz, sys_updated timestamp_ntz"
OLD = dt.datetime(2024, 1, 1)
TS = dt.datetime(2025, 1, 1)


def test_insert_overwrite_and_keep(spark):
    target = spark.createDataFrame([("a", "x", 1, OLD, None), ("b", "y", 2, OLD, OLD)], TARGET)
    source = spark.createDataFrame([("a", None, 5), ("c", "z", 3)], "k string, v string, w int")
    got = {r["k"]: r for r in keyed_upsert(target, source, ["k"], TS).collect()}
    assert (got["a"]["v"], got["a"]["w"], got["a"]["sys_created"], got["a"]["sys_updated"]) == (None, 5, OLD, TS)
    assert (got["b"]["v"], got["b"]["sys_updated"]) == ("y", OLD)
    assert (got["c"]["sys_created"], got["c"]["sys_updated"]) == (TS, None)


def test_repeating_a_merge_changes_only_sys_updated(spark):
    target = spark.createDataFrame([("a", "x", 1, OLD, None)], TARGET)
    source = spark.createDataFrame([("a", "x", 1), ("n", "new", 7)], "k string, v string, w int")
    once = keyed_upsert(target, source, ["k"], TS)
    later = dt.datetime(2025, 2, 1)
    twice = keyed_upsert(once, source, ["k"], later)
    cols = ["k", "v", "w", "sys_created"]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    assert {r["sys_updated"] for r in twice.collect()} == {later}


def test_ordered_loads_apply_one_after_another(spark):
    rows = spark.createDataFrame(
        [("a", "first", 1, 1, 0), ("a", "second", 2, 2, 0), ("b", "only", 3, 1, 5), ("b", "same load later", 4, 1, 9)],
        "k string, v string, w int, load int, pos int",
    )
    winners = collapse_loads(rows, ["k"], [F.col("load")], [F.col("pos")]).drop("load", "pos")
    target = spark.createDataFrame([], TARGET)
    got = {r["k"]: r for r in insert_all(target, winners, ["k"], TS).collect()}
    assert (got["a"]["v"], got["a"]["sys_updated"]) == ("second", TS)
    assert (got["b"]["v"], got["b"]["sys_updated"]) == ("same load later", None)


@settings(max_examples=5, deadline=None)
@given(
    st.dictionaries(st.sampled_from("abcdefgh"), st.integers(0, 9), max_size=6),
    st.dictionaries(st.sampled_from("abcdefgh"), st.integers(0, 9), max_size=6),
)
def test_keys_stay_unique_and_source_wins(spark, old, new):
    target = spark.createDataFrame([(k, None, v, OLD, None) for k, v in old.items()], TARGET)
    source = spark.createDataFrame([(k, None, v) for k, v in new.items()], "k string, v string, w int")
    got = {r["k"]: r["w"] for r in keyed_upsert(target, source, ["k"], TS).collect()}
    assert got == {**old, **new}


def test_batch_time_does_not_depend_on_the_host_zone(spark, monkeypatch):
    import time

    from tradelake.operators.upsert import ts_literal

    noon = dt.datetime(2025, 1, 1, 12)
    monkeypatch.setenv("TZ", "Europe/Moscow")
    time.tzset()
    try:
        text = spark.range(1).select(ts_literal(noon).cast("string").alias("t")).first()["t"]
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()
    assert text == "2025-01-01 12:00:00"
