"""The task status table kept current from the event log read as a stream.

The fold of events into a status is a streaming aggregation keyed by task id
whose state lives in the checkpointed state store. Because each task's result
is chosen by ``max_by`` over ``seq``, late or replayed events can never undo
an event with a higher ``seq``, whatever the arrival order. Each micro-batch
receives the tasks whose fold changed and rewrites only the parts of
``task_status`` that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.ledger import fold_actions, state_from_folded, with_master_effects
from tradelake.session import new_run_dir
from tradelake.streaming.buckets import BucketedTable
from tradelake.streaming.sources import run_to_end, table_stream

STATUS_SCHEMA = "task_id string, parent_task_id string, status string, error_message string, message_id string, last_seq bigint"


def status_table(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, "task_id", STATUS_SCHEMA)


def ledger_stream(events: DataFrame, status_root: str, checkpoint: str) -> None:
    """Fold a stream of task events into the status table at ``status_root``."""
    table = status_table(events.sparkSession, status_root)

    def merge(changed: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, state_from_folded(changed))

    folded = fold_actions(with_master_effects(events))
    run_to_end(folded.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def task_ledger_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """task_status after the whole event log was read as a stream, then the
    stream restarted from its checkpoint (which finds nothing new)."""
    out = out or new_run_dir(spark, "task_ledger_stream")
    for _ in range(2):
        ledger_stream(table_stream(spark, data_dir, "task_events"), f"{out}/task_status", f"{out}/checkpoint")
    return status_table(spark, f"{out}/task_status").read()

