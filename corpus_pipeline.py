"""Prepare a training corpus: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, data_dir), works on all documents its
predecessor kept and returns what it keeps. Stages that need more than the
documents (labels, the benchmark) read it from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.leaks import leaked_passages, without_leaks
from tradelake.llm.mixing import mix_sources, source_weights
from tradelake.llm.sharding import shard_documents
from tradelake.llm.similarity import keep_one_each, similar_documents
from tradelake.llm.tables import keep, read_table
from tradelake.llm.toxicity import fitted_lexicon, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return toxicity_scores(docs, fitted_lexicon(spark, data_dir)).where(F.col("toxicity") < 0.5).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_each(docs, keep(similar_documents(docs), "near-copies"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return without_leaks(docs, leaked_passages(docs, read_table(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many documents as before, repeated so that small sources weigh more."""
    return mix_sources(docs, source_weights(docs)).drop("copy")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in curve order, with their shard and their slot in it."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing each result
    to the shared work folder before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
