"""Request tables: parameter overrides, listing waves and planned history pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake.operators.quality import RejectedRows, enforce
from tradelake.sources import requests as req
from tradelake.tables import SECURITIES


def test_later_parameters_win(spark):
    df = spark.createDataFrame([({"date": "2024-01-01", "limit": "1"}, {"limit": "100", "start": "200"})], "p map<string,string>, o map<string,string>")
    assert df.select(req.override_params(F.col("p"), F.col("o"))).first()[0] == {"date": "2024-01-01", "limit": "100", "start": "200"}


def test_listing_wave_requests(spark):
    loads = spark.createDataFrame([(1, 400)], "load_id bigint, start bigint")
    got = req.listing_wave(loads).orderBy("start").collect()
    assert [r["start"] for r in got] == [400, 500, 600, 700]
    assert got[1]["params"] == {"start": "500", "limit": "100"}
    assert len({r["request_id"] for r in got}) == 4


def test_history_pages_follow_the_inclusive_cursor(spark):
    days = spark.createDataFrame(
        [("stock", "shares", dt.date(2024, 1, 1), 250), ("stock", "shares", dt.date(2024, 1, 2), 200),
         ("stock", "shares", dt.date(2024, 1, 3), 0), ("stock", "shares", dt.date(2024, 1, 4), None)],
        "engine string, market string, trade_date date, total bigint",
    )
    got = {}
    for r in req.history_pages(days).collect():
        got.setdefault(r["trade_date"].day, []).append(r["start"])
    assert {k: sorted(v) for k, v in got.items()} == {1: [0, 100, 200], 2: [0, 100, 200], 3: [0]}
    probe = req.history_probes(days.limit(1)).first()
    assert probe["url"].endswith("history/engines/stock/markets/shares/securities.json")
    assert probe["params"] == {"date": "2024-01-01", "limit": "1"}


def test_strict_mode_fails_the_batch(spark):
    rows = spark.createDataFrame([(["ONLY_ONE_CELL"],)], "cells array<string>")
    valid, rejected = enforce(rows, SECURITIES)
    assert valid.count() == 0 and rejected.count() == 1
    with pytest.raises(RejectedRows):
        enforce(rows, SECURITIES, strict=True)
