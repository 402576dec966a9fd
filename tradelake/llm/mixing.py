"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson variable says whose mean is
the repetition rate of its source. The variable is a fixed function of the
document and a seed, so a rerun or a retried task draws the same copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import keep, read_table

# Sources are weighted by their size to this power, which lifts small ones.
TEMPERATURE = 0.7


def source_weights(docs: DataFrame, source_column: str = "source", power: float = TEMPERATURE) -> DataFrame:
    """A target weight per source: its number of documents to ``power``."""
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    return sizes.select("source", F.pow("n", F.lit(power)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Repeat documents so that sources make up the given shares, and shuffle.

    ``weights`` (source, weight) states the wanted shares; null is a source of
    its own. Sources without a weight, or with one that is null, zero or less,
    contribute nothing. About ``total`` documents come out, as many as went in
    where it is not given. Returns the columns of ``docs`` plus ``copy`` (1, 2,
    ...; a column of that name is replaced) in an order that is random but
    fixed by the seed. Rows equal in id and text get equal numbers of copies.
    """
    sizes = docs.groupBy(F.col(source_column).alias("_source")).agg(F.count("*").alias("_n"))
    sizes = sizes.join(weights.where("weight > 0"), F.col("_source").eqNullSafe(F.col("source")))
    sizes = keep(sizes.select("_source", "_n", F.col("weight").cast("double").alias("_weight")), "source-sizes")
    whole = sizes.agg(F.sum("_weight").alias("weight"), F.sum("_n").alias("n")).first()
    wanted = total if total is not None else whole["n"] or 0
    rates = sizes.select("_source", (F.lit(wanted / (whole["weight"] or 1.0)) * F.col("_weight") / F.col("_n")).alias("_rate"))
    source_type = docs.schema[source_column].dataType.simpleString()
    rates = keep(rates.mapInArrow(_poisson_steps, f"_source {source_type}, _steps array<double>"), "repetition-rates")

    document = [F.col(id_column), F.col(text_column)]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *document), 11) * F.lit(2.0**-53)
    count = F.size(F.filter("_steps", lambda step: step <= F.col("_uniform")))
    copies = (
        docs.drop("copy")
        .join(rates, F.col(source_column).eqNullSafe(F.col("_source")))
        .withColumn("_uniform", uniform)
        .withColumn("_count", count)
        .where("_count > 0")
        .drop("_source", "_steps", "_uniform")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
        .drop("_count")
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), *document, "copy"))
    )
    return copies.repartition("_order").sortWithinPartitions("_order").drop("_order")


def _poisson_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distribution function of each source's Poisson variable at 0, 1, ...
    as far as a uniform number of 53 bits can tell it from 1."""
    for batch in batches:
        steps = []
        for rate in batch.column("_rate").to_numpy(zero_copy_only=False):
            k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
            log_factorial = np.concatenate(([0.0], np.cumsum(np.log(np.maximum(k[1:], 1)))))
            steps.append(np.cumsum(np.exp(k * np.log(rate) - rate - log_factorial)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_source"), pa.array([s.tolist() for s in steps], pa.list_(pa.float64()))], ["_source", "_steps"]
        )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_weights(docs))
