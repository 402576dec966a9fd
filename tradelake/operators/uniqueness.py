"""Keys that a plain insert must refuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of a key filter: 2 MB in 512 rows, whatever the number of keys.
FILTER_BITS = 1 << 24


def _slot(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1


def key_filter(rows: DataFrame, key: list[str]) -> DataFrame:
    """A bit table over the hashed keys of ``rows`` (bucket, bits)."""
    slots = rows.select(_slot(key).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def possible_members(rows: DataFrame, filter_: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose key may be in a key filter: all that are, and few
    others. The filter is broadcast, so the rest is dropped where it is read."""
    slot = _slot(key)
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    joined = rows.join(F.broadcast(filter_), F.bitmap_bucket_number(slot) == F.col("bucket"))
    return joined.filter(is_set).select(*rows.columns)


def duplicates(batch: DataFrame, stored: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The rows of ``batch`` that cannot be inserted, with sorted ``reasons``:
    ``unique:batch`` where an earlier row by ``order`` has the same key,
    ``unique:stored`` where ``stored`` has it.

    Only stored rows that may share a key with the batch are shuffled.
    """
    repeated = batch.groupBy(*key).agg(F.min(F.struct(*order)).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    known = possible_members(stored.select(*key), key_filter(batch, key), key).distinct().withColumn("_stored", F.lit(True))
    later = F.when(F.struct(*order) > F.col("_first"), F.lit("unique:batch"))
    taken = F.when(F.col("_stored"), F.lit("unique:stored"))
    checked = batch.join(repeated.drop("_n"), key, "left").join(known, key, "left")
    checked = checked.withColumn("reasons", F.array_compact(F.array(later, taken))).drop("_first", "_stored")
    return checked.filter(F.size("reasons") > 0)
