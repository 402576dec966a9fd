"""Sharding along a Hilbert curve over document metadata.

Each metadata column is cut into bins; the bins are the coordinates of a cell,
and cells are visited in the order of a Hilbert curve, which keeps near ones
together. Shards are runs of equal length on that curve, so each covers narrow
ranges of all columns at once and readers can skip most files by any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from tradelake.llm.tables import keep, read_table

# Bins per metadata column: 2 to this power.
BIN_BITS = 5


def curve_order(docs: DataFrame, dimensions: tuple[str, ...], id_column: str = "doc_id") -> DataFrame:
    """Lay out ``docs`` along the curve: rows sorted by their cell, written to
    the shared work folder, with ``rank`` counting them from 0.

    Columns may be numbers or strings; nulls share the first bin. Rows of one
    cell are spread by a hash of their id, then by all other columns but the
    text, so a cell with most of the rows fills many partitions. Columns of
    ``docs`` named ``rank`` are replaced.
    """
    docs = docs.drop("rank")
    bins = _bins(docs, dimensions)
    rows = docs.withColumn("_cell", _hilbert_index(F.array(*bins)) if bins else F.lit(0).cast("long"))
    rows = rows.withColumn("_spread", F.xxhash64(id_column, *dimensions))
    keys = ["_cell", "_spread", id_column]
    laid_out = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_cell", "_spread")
    # The written rows carry their partition and place in it, so counts per
    # partition are all that is missing for a rank over everything.
    laid_out = keep(laid_out.withColumn("_place", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftrightunsigned("_place", 33)
    sizes = {r["part"]: r["n"] for r in laid_out.groupBy(part.alias("part")).count().withColumnRenamed("count", "n").collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist(), strict=False))
    starts = docs.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "_part long, _start long")
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    ranked = laid_out.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return ranked.withColumn("rank", F.col("_start") + within).drop("_part", "_start", "_place")


def shard_documents(
    docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = ("source", "lang", "n_chars"), id_column: str = "doc_id"
) -> DataFrame:
    """Deal all rows to ``shards`` runs on the curve whose sizes differ by one
    at most. Returns the columns of ``docs`` plus ``shard`` (from 0) and
    ``slot``, the row's place in its shard (from 0, no gaps); columns of those
    names are replaced. Repeated rows each get a slot of their own.
    """
    ranked = curve_order(docs.drop("shard", "slot"), dimensions, id_column)
    total = ranked.count()
    ranked = ranked.withColumn("shard", F.expr(f"cast((rank * {shards} + {shards - 1}) div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L) div {shards}")
    return ranked.withColumn("slot", F.col("rank") - first).drop("rank")


def _bins(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """A bin per column: how many of its quantiles do not exceed the value."""
    texts = [c for c in dimensions if not isinstance(docs.schema[c].dataType, NumericType)]
    shared = {}
    if texts:
        ends = docs.agg(*(f(F.col(c).cast("string")).alias(f"{n}_{c}") for c in texts for n, f in (("low", F.min), ("high", F.max)))).first()
        shared = {c: _shared_length(ends[f"low_{c}"] or "", ends[f"high_{c}"] or "") for c in texts}
    numbers = {c: _text_number(F.col(c), shared[c]) if c in shared else F.col(c).cast("double") for c in dimensions}
    cuts = [i / (1 << BIN_BITS) for i in range(1, 1 << BIN_BITS)]
    found = docs.agg(*(F.percentile_approx(n, cuts, 10_000).alias(c) for c, n in numbers.items())).first() if numbers else None
    return [
        F.coalesce(sum(((n >= F.lit(cut)).cast("int") for cut in sorted(set(found[c] or []))), F.lit(0)), F.lit(0)).cast("int")
        for c, n in numbers.items()
    ]


def _shared_length(low: str, high: str) -> int:
    """Length of the beginning that all values between two strings share."""
    return next((i for i, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))


def _text_number(value: Column, skip: int) -> Column:
    """A number that orders strings by the six bytes after their shared beginning."""
    part = F.encode(F.substring(value.cast("string"), skip + 1, 6), "UTF-8")
    return F.conv(F.rpad(F.substring(F.hex(part), 1, 12), 12, "0"), 16, 10).cast("double")


@F.pandas_udf(LongType())
def _hilbert_index(cells: pd.Series) -> pd.Series:
    """Place of each cell on the Hilbert curve through all cells.

    The curve turns and mirrors its halves so that consecutive cells touch:
    going from the highest bit down, each coordinate undoes these turns for the
    ones after it, and a running exclusive-or then yields the index bits.
    """
    x = np.stack(cells.to_numpy()).astype(np.int64).T.copy()
    for bit in range(BIN_BITS - 1, 0, -1):
        below = (1 << bit) - 1
        for row in x:
            mirrored = (row >> bit) & 1 == 1
            swapped = np.where(mirrored, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            row ^= swapped
    for above, row in zip(x[:-1], x[1:], strict=True):
        row ^= above
    flip = np.zeros_like(x[0])
    for bit in range(BIN_BITS - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(BIN_BITS - 1, -1, -1):
        for row in x:
            index = index << 1 | (row >> bit) & 1
    return pd.Series(index)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    The shards follow the law ``rows``: their row counts differ by one at most.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    placed = shard_documents(docs)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
