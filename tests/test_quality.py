"""Row rules of the stored tables."""

from __future__ import annotations

import random

from tradelake.operators.quality import row_reasons, split_valid
from tradelake.operators.uniqueness import duplicates, key_filter, possible_members
from tradelake.tables import HISTORY, SECURITIES


def history_row(**overrides):
    cells = ["TQBR", "2024-09-02", "Made-up share", "ABCD", "10", "100.50"] + [None] * 14 + ["3", "RUB", None, "2024-09-02"]
    names = [c.name for c in HISTORY.columns]
    for name, value in overrides.items():
        cells[names.index(name)] = value
    return cells


def reasons(spark, rows, spec):
    df = spark.createDataFrame([(r,) for r in rows], "cells array<string>")
    return [r[0] for r in df.select(row_reasons("cells", spec)).collect()]


def test_history_rules(spark):
    rows = [
        history_row(),
        history_row()[:23],
        history_row(value=None, secid=None),
        history_row(tradedate="2024-13-01", open="abc", tradingsession="x"),
        history_row(boardid="B" * 13, currencyid="RUBLES-RUB"),
    ]
    assert reasons(spark, rows, HISTORY) == [
        [],
        ["width"],
        ["null:secid", "null:value"],
        ["type:open", "type:tradedate", "type:tradingsession"],
        ["length:boardid", "length:currencyid"],
    ]


def test_listing_rules_and_the_split_law(spark):
    good = ["ABCD", "Made-up", None, None, None, "1", "7", None, None, None, "common_share", "stock_shares", "TQBR", "TQBR"]
    bad_int = list(good)
    bad_int[5] = "yes"
    long_name = list(good)
    long_name[3] = "n" * 766
    rows = [good, good[:13], [None] + good[1:], bad_int, long_name]
    assert reasons(spark, rows, SECURITIES) == [[], ["width"], ["null:secid"], ["type:is_traded"], ["length:name"]]
    df = spark.createDataFrame([(r,) for r in rows], "cells array<string>")
    valid, rejected = split_valid(df, SECURITIES)
    assert valid.count() + rejected.count() == df.count()


def test_duplicates_match_an_insert_row_by_row(spark):
    rng = random.Random(4)
    rows = [(i, f"k{rng.randrange(60)}", rng.choice((None, "x", "X "))) for i in range(150)]
    stored = [(f"k{i}", v) for i in range(0, 60, 3) for v in ("x", None)]
    expected, seen = {}, set()
    for place, k, v in rows:
        # As in a database, a key with a null equals no other.
        reasons = ["unique:batch"] * (v is not None and (k, v) in seen) + ["unique:stored"] * (v is not None and (k, v) in stored)
        seen.add((k, v))
        if reasons:
            expected[place] = reasons
    batch = spark.createDataFrame(rows, "place int, k string, v string").repartition(5)
    got = duplicates(batch, spark.createDataFrame(stored, "k string, v string"), ["k", "v"], ["place"])
    assert {r["place"]: r["reasons"] for r in got.collect()} == expected


def test_a_key_filter_misses_no_key(spark):
    keys = spark.range(5000).selectExpr("id * 7 as k")
    kept = possible_members(spark.range(35000).selectExpr("id as k"), key_filter(keys, ["k"]), ["k"])
    assert kept.join(keys, "k", "left_semi").count() == 5000
    assert kept.count() < 5100
    assert key_filter(keys, ["k"]).count() <= 512
