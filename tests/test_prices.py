"""Monthly candles and dividend-adjusted closes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from tradelake.plans import prices

CASES = [
    ("monthly_candles", prices.monthly_candles, prices.MONTHLY_CANDLES_SQL),
    ("adjusted_history", prices.adjusted_history, prices.ADJUSTED_HISTORY_SQL),
]


def by_text(rows):
    """Rows in a fixed order; products of floats may differ in their last digits."""
    return sorted(tuple(f"{v:.12g}" if isinstance(v, float) else str(v) for v in row) for row in rows)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_prices_match_sql(spark, data_root, name, query, sql):
    con = duckdb.connect()
    for table in ("securities_hist", "securities_dict", "finam_divs"):
        con.sql(f"create view {table} as select * from '{data_root}/sf0.01/{table}.parquet'")
    expected = by_text(con.sql(sql).fetchall())
    assert expected
    assert by_text(query(spark, f"{data_root}/sf0.01").collect()) == expected


def test_candles_skip_nulls_and_count_days(spark):
    # Made-up bars: the first has no open, the last no close and no trades.
    columns = "secid string, boardid string, currencyid string, tradedate date, open decimal(38,10), high decimal(38,10), low decimal(38,10), close decimal(38,10), numtrades decimal(38,10), volume decimal(38,10), value decimal(38,10)"
    days = [(1, None, 9, 7, 8, 3), (2, 5, 6, 4, 5, 1), (31, 6, None, None, None, 0)]
    rows = [("A", "X", None, dt.date(2024, 1, d), *(None if v is None else Decimal(v) for v in (o, h, lo, c, n)), None, Decimal(n)) for d, o, h, lo, c, n in days]
    (candle,) = prices.candles(spark.createDataFrame(rows, columns)).collect()
    assert candle[3:] == (dt.date(2024, 1, 1), 5, 9, 4, 5, 4, None, 4, 2)
    assert prices.candles(spark.createDataFrame([], columns)).collect() == []


def test_adjusted_closes_by_hand(spark):
    # Made-up prices and dividends of one share; B has no dividends.
    def day(d):
        return dt.date(2024, 5, d)

    bars = [("A", day(2), 100), ("A", day(3), 200), ("A", day(6), 50), ("A", day(7), 40), ("B", day(2), 1)]
    at, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    dividends = [
        ("A", day(1), 5, at, None),  # before the first bar
        ("A", day(3), 90, at, None),  # revised by the next
        ("A", day(3), 20, at, later),
        ("A", day(6), 60, at, None),  # more than the close
        ("A", day(7), 10, at, None),  # no bar after it
    ]
    got = prices.adjusted_closes(
        spark.createDataFrame([(s, d, Decimal(c)) for s, d, c in bars], "secid string, tradedate date, close decimal(38,10)"),
        spark.createDataFrame(
            [(s, d, Decimal(v), *t) for s, d, v, *t in dividends],
            "secid string, dividend_record_date date, dividend_value decimal(19,2), sys_created timestamp_ntz, sys_updated timestamp_ntz",
        ),
    )
    assert sorted((r["secid"], r["tradedate"].day, r["factor"], r["adjusted_close"]) for r in got.collect()) == [
        ("A", 2, 0.9, 90.0), ("A", 3, 0.9, 180.0), ("A", 6, 1.0, 50.0), ("A", 7, 1.0, 40.0), ("B", 2, 1.0, 1.0),
    ]
