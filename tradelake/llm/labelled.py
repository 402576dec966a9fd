"""Labelled documents for fitting a classifier, and those held back from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.tables import keep


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept for judging a classifier: one in five, by a
    checksum of its id. A null id is not held out."""
    return F.coalesce(F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``per_class`` texts of each class (text, label 0 or 1).

    They are the labelled documents, not held out, whose ids have the smallest
    hashes. Null labels, null texts and ids without a document are left out;
    equal texts with equal labels count once.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(id_column)).select(
        F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label")
    )
    chosen = [known.where(f"label = {k}").orderBy(F.xxhash64("_id"), "_id").limit(per_class) for k in (0, 1)]
    # At most twice per_class ids, so they can be sent to every task.
    ids = F.broadcast(keep(chosen[0].union(chosen[1]), "training-ids"))
    texts = docs.select(id_column, "text").join(ids, F.col(id_column) == F.col("_id")).select("text", "label").where("text is not null")
    return keep(texts.dropDuplicates(), "training-texts")
