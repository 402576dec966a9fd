"""Recorded API responses: one row per response, decoded into text-cell rows.

A recorder may write the same response more than once; copies share a
``request_id`` and are collapsed first. A response *fails* when the fetch
reported an error, the body is missing or not JSON, or the body lacks the block
named by its root. A block whose ``data`` is ``[]`` is an *empty* page, which
ends paging; it is not a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.blocks import block_rows, response_block

OK, EMPTY, FAILED = "ok", "empty", "failed"


def unique_responses(pages: DataFrame) -> DataFrame:
    """One row per ``request_id``; the recorder's copies are identical."""
    return pages.dropDuplicates(["request_id"])


def decode(pages: DataFrame, root: Column | str | None = None) -> DataFrame:
    """Add ``rows`` (array of text-cell arrays), ``failed`` and ``status``.

    ``root`` names the block to read; by default the ``root`` column.
    """
    root_col = F.col("root") if root is None else (F.lit(root) if isinstance(root, str) else root)
    # The body is parsed once into a column; the block is then picked from it.
    failed = F.col("error").isNotNull() | F.col("body").isNull() | F.col("rows").isNull()
    return (
        pages.withColumn("_parsed", response_block(F.col("body")))
        .withColumn("rows", block_rows(F.col("_parsed"), root_col))
        .drop("_parsed")
        .withColumn("failed", failed)
        .withColumn(
            "status",
            F.when(F.col("failed"), F.lit(FAILED)).when(F.size("rows") == 0, F.lit(EMPTY)).otherwise(F.lit(OK)),
        )
    )


def block_decode(decoded: DataFrame) -> DataFrame:
    """Per response: its data rows as text cells, or one row telling that the
    page was empty or failed."""
    good = decoded.filter(F.col("status") == OK).select(
        "request_id", F.lit(OK).alias("status"), F.posexplode("rows").alias("pos", "cells")
    )
    marks = decoded.filter(F.col("status") != OK).select(
        "request_id",
        "status",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    return good.unionByName(marks)


def first_error(failed: Column, error: Column, *order: Column) -> Column:
    """The error text of the first failed response in ``order``."""
    return F.min_by(F.when(failed, error), F.when(failed, F.struct(*order)))


def first_error_text(failed: Column, error: Column, *order: Column) -> Column:
    """The error text of the first failed response that has one."""
    has_text = failed & error.isNotNull()
    return F.min_by(F.when(has_text, error), F.when(has_text, F.struct(*order)))
