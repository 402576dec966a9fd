"""Task ledger: status rules, lineage, root progress, consumer bookkeeping."""

from __future__ import annotations

import datetime as dt

EVENTS = (
    "seq bigint, task_id string, parent_task_id string, master_task_id string, event string, success boolean,"
    " end_flag boolean, error_message string, message_id string, ts timestamp_ntz"
)
T0 = dt.datetime(2025, 1, 1)


def ev(seq, task, event, parent=None, master=None, end_flag=None, error=None, message_id=None):
    success = {"succeeded": True, "failed": False}.get(event)
    return (seq, task, parent, master, event, success, end_flag, error, message_id, T0 + dt.timedelta(seconds=seq))


DELIVERIES = "topic string, consumer_group string, message_id string, kind string, ts timestamp_ntz"


ENVELOPES = "message_id string, topic string, header string, message string, published_at timestamp_ntz"


def envelope(mid, rtype, message, topic="front_topic", task_id=None):
    header = f'{{"id": "{task_id or mid}", "type": "{rtype}"}}' if rtype is not None else "not json"
    return (mid, topic, header, message, T0)


def test_a_failed_task_is_retried_once_per_failure(spark, scratch):
    from tradelake.plans.ledger import retry_failed_tasks
    from tradelake.tables import SOURCES

    at = dt.datetime(2025, 1, 1)

    def event(seq, task, kind, error=None):
        return (seq, task, None, None, kind, None, None, error, None, at)

    # Made-up events: a failed, b was picked again, c raised but has no envelope.
    events = [event(1, "a", "picked"), event(2, "a", "failed", "no answer"), event(3, "b", "failed", "x"), event(4, "b", "picked"), event(5, "c", "raised")]
    envelopes = [("10-0", '{"id": "a"}', "{}"), ("12-0", '{"id": "a"}', '{"x": 1}'), ("20-3", '{"id": "b"}', "{}")]
    rows = [(i, "tasks_topic", header, message, at) for i, header, message in envelopes]
    spark.createDataFrame(rows, SOURCES["task_messages"]).write.parquet(f"{scratch}/task_messages.parquet")

    def retry(*more):
        spark.createDataFrame(events + list(more), SOURCES["task_events"]).write.mode("overwrite").parquet(f"{scratch}/task_events.parquet")
        return sorted(map(tuple, retry_failed_tasks(spark, scratch, f"{scratch}/topic").collect()))

    first = ("a", "failed", "no answer", "12-0", "tasks_topic", '{"id": "a"}', '{"x": 1}', "21-0")
    assert retry() == [first]
    # A rerun and a new event of another task send nothing again.
    assert retry() == [first]
    assert retry(event(6, "b", "failed", "y"))[0] == first
    # Once a fails again, it is sent again.
    again = retry(event(6, "b", "failed", "y"), event(7, "a", "picked"), event(8, "a", "failed", "z"))
    assert [(r[0], r[2], r[7]) for r in again] == [("a", "z", "24-0"), ("b", "y", "23-0")]


def test_lost_requests_are_recovered_once(spark, scratch):
    from tradelake.plans.ledger import recover_requests
    from tradelake.tables import SOURCES

    # Made-up requests: a was relayed, b taken and lost twice over, c not taken yet.
    at = dt.datetime(2025, 1, 1)
    sent = [("10-0", "front_topic", "a"), ("11-0", "tasks_topic", "a"), ("12-0", "front_topic", "b"), ("12-10", "front_topic", "b"), ("13-0", "front_topic", "c")]
    envelopes = spark.createDataFrame([(i, topic, f'{{"id": "{task}"}}', "{}", at) for i, topic, task in sent], SOURCES["task_messages"])
    taken = [("10-0", "acked"), ("10-0", "delivered"), ("12-0", "delivered"), ("12-10", "delivered"), ("12-10", "acked")]

    def recover(*more):
        rows = [("front_topic", "worker_1", i, kind, at) for i, kind in [*taken, *more]]
        deliveries = spark.createDataFrame(rows, SOURCES["deliveries"])
        events = spark.createDataFrame([(1, "a", None, None, "picked", None, None, None, None, at)], SOURCES["task_events"])
        return sorted(map(tuple, recover_requests(spark, envelopes, deliveries, events, scratch).collect()))

    first = ("12-10", "b", True, "tasks_topic", '{"id": "b"}', "{}", "14-0")
    assert recover() == [first]
    assert recover() == [first]
    # A request that gets lost later is the only one sent then.
    assert recover(("13-0", "delivered")) == [first, ("13-0", "c", False, "tasks_topic", '{"id": "c"}', "{}", "15-0")]
    status = {r["task_id"]: r["status"] for r in spark.read.parquet(f"{scratch}/task_status").collect()}
    assert status == {"a": "PROGRESS", "b": "NEW", "c": "NEW"}
