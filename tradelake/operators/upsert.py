"""Keyed merges on plain Parquet tables.

Parquet has no MERGE, so a merge is a pure function from (target, source,
batch time) to the new table, followed by a write. Matched keys take every
source value, NULL included; ``sys_created`` survives; ``sys_updated`` is set
even when nothing changed. New keys get ``sys_created = batch_ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT = ("sys_created", "sys_updated")


def ts_literal(batch_ts: dt.datetime | str | Column) -> Column:
    if isinstance(batch_ts, Column):
        return batch_ts.cast("timestamp_ntz")
    # As text, so that the time zone of the host plays no part.
    return F.lit(str(batch_ts)).cast("timestamp_ntz")


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The last row per key by ``order`` (the greatest wins).

    A grouped ``max_by`` combines rows before the shuffle, so a hot key is
    reduced on the map side instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in others])


def collapse_loads(rows: DataFrame, key: list[str], load_order: list[Column], row_order: list[Column]) -> DataFrame:
    """Apply several loads in order to one batch: per key, the row of the last
    load (then the last row in it) wins, and ``_loads`` counts the loads that
    held the key, so a key first inserted and then matched is known."""
    others = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct(*load_order, *row_order)).alias("_row"),
        F.size(F.collect_set(F.struct(*load_order))).alias("_loads"),
    )
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in others], "_loads")


def insert_all(schema_of: DataFrame, source: DataFrame, key: list[str], batch_ts: dt.datetime | str | Column) -> DataFrame:
    """A merge into an empty table: every source key is new. A key that came
    from more than one ordered load was also matched, so it gets
    ``sys_updated``. No join is needed."""
    ts = ts_literal(batch_ts)
    loads = F.col("_loads") if "_loads" in source.columns else F.lit(1)
    cols = []
    for f in schema_of.schema.fields:
        if f.name == "sys_created":
            cols.append(ts.alias("sys_created"))
        elif f.name == "sys_updated":
            cols.append(F.when(loads > 1, ts).cast("timestamp_ntz").alias("sys_updated"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return source.select(*cols)


def keyed_upsert(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    batch_ts: dt.datetime | str | Column,
    data_cols: list[str] | None = None,
) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``.

    ``source`` may carry ``_loads``: when a key came from more than one ordered
    load, a key new to the target was inserted and then matched within the
    batch, so it also gets ``sys_updated``.
    """
    ts = ts_literal(batch_ts)
    data_cols = data_cols or [c for c in target.columns if c not in AUDIT and c not in key]
    if "_loads" not in source.columns:
        source = source.withColumn("_loads", F.lit(1))
    t = target.select(*key, *data_cols, *AUDIT, F.lit(True).alias("_in_target"))
    s = source.select(*key, *[F.col(c).alias(f"_src_{c}") for c in data_cols], "_loads", F.lit(True).alias("_in_source"))
    joined = t.join(s, key, "full_outer")
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_s = F.coalesce(F.col("_in_source"), F.lit(False))
    values = [F.when(in_s, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) for c in data_cols]
    created = F.when(in_t, F.col("sys_created")).otherwise(ts).alias("sys_created")
    updated = (
        F.when(in_s & (in_t | (F.col("_loads") > 1)), ts)
        .when(in_s, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("sys_updated"))
        .alias("sys_updated")
    )
    ordered = [c for c in target.columns]
    return joined.select(*key, *values, created, updated).select(*ordered)


def truncate_reload(
    target: DataFrame, source: DataFrame | None, key: list[str], batch_ts: dt.datetime | str | Column
) -> DataFrame:
    """Replace ``target`` by a complete ``source``; keep it when there is none."""
    if source is None:
        return target
    return insert_all(target, source, key, batch_ts)
