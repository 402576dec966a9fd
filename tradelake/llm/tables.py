"""Reading corpus tables, keeping intermediate ones, and fixed-size filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import new_run_dir, remove_path

# Bits of a membership filter: 8 MB whatever the number of values in it.
FILTER_BITS = 26
# Bytes of text that a Python task receives at once.
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder.

    Texts go to Python tasks in batches of a few megabytes, however long they
    are, so that a task's memory does not depend on them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Folders written by ``keep``, one list per running ``keep_only``.
_written: list[list[str]] = []


def keep_only(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``keep`` what ``build`` returns, then remove the tables that it kept on
    the way, so that the work folder holds those of one step at a time."""
    _written.append([])
    try:
        found = build()
    finally:
        inner = _written.pop()
    kept = keep(found, name)
    for path in inner:
        remove_path(found.sparkSession, path)
    return kept


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later stages and retries after a lost executor start from these files, and
    the planner knows their size, so it broadcasts a side only where it is
    small and otherwise shuffles it with adaptive splitting of hot keys.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    if _written:
        _written[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def membership_bits(values: DataFrame, column: str) -> np.ndarray:
    """A bit table of the 64-bit hashes in ``column``, as 64-bit words.

    The table has a fixed size, so the driver holds at most 8 MB and collects
    at most a million words. Each hash sets two bits, which others may set as
    well: the table only spares work, and an exact join must follow it.
    """
    low = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    high = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    slots = values.select(F.explode(F.array(low, high)).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    words = slots.groupBy(F.shiftrightunsigned("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def maybe_member(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit hashes may be in the bit table."""
    found = _has_bit(table, hashes >> np.uint64(64 - FILTER_BITS))
    found[found] = _has_bit(table, hashes[found] & np.uint64((1 << FILTER_BITS) - 1))
    return found


def _has_bit(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def list_column(values: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list column of 64-bit integers."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that arrays built from them stay small."""
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def array_slices(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Numbered arrays as rows of (slice, counts)."""
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), list_column(list(parts.values()))], ["slice", "counts"])


def sum_arrays(slices: DataFrame) -> dict[int, np.ndarray]:
    """Add up the arrays in ``slices`` (slice, counts) by slice number.

    Slices are added where they arrive, one row at a time, so a task holds one
    array per slice however many tasks sent one; the driver gets the sums.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                total[i] = total.get(i, 0) + part.values.to_numpy()
        yield array_slices(total)

    sums = slices.repartition("slice").mapInArrow(add_up, slices.schema).toArrow()
    return {i: part.values.to_numpy() for i, part in zip(sums["slice"].to_pylist(), sums["counts"], strict=True)}
