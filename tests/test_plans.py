"""Physical plans: filters reach the scan, small sides are broadcast, top-k is
cut before the shuffle, and page parsing is the only Python stage."""

from __future__ import annotations

import pytest

from tradelake.plans import dividends, ledger, reports

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


def test_screen_history_prunes_at_the_scan(spark, data):
    p = plan(reports.screen_history(spark, data))
    assert "PushedFilters: [IsNotNull(tradedate), GreaterThanOrEqual(tradedate,2024-01-01)" in p
    assert "BroadcastHashJoin" in p


def test_pending_messages_limits_before_the_shuffle(spark, data):
    p = plan(ledger.pending_messages(spark, data))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize(
    "query",
    [ ledger.task_state, ledger.master_status, reports.screen_dividends],
)
def test_no_python_outside_page_parsing(spark, data, query):
    p = plan(query(spark, data))
    assert not any(node in p for node in PYTHON_NODES)


def test_page_parsing_is_one_python_stage(spark, data):
    p = plan(dividends.page_classify(spark, data))
    assert p.count("MapInPandas") == 1


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def exchange_inputs(df) -> list[str]:
    """The input column lists of every shuffle in the formatted plan."""
    text = formatted(df)
    inputs, in_exchange = [], False
    for line in text.splitlines():
        if line.startswith("(") and ")" in line:
            in_exchange = " Exchange" in line and "Broadcast" not in line
        elif in_exchange and line.startswith("Input"):
            inputs.append(line)
    return inputs
