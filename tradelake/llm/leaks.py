"""Benchmark decontamination: find test passages in training texts.

Texts are hashed under spaced seeds: fixed masks over a few consecutive words
of which some positions are ignored. A passage whose words were changed here
and there still agrees with the original under some mask. Each agreement is
then checked word by word around the hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import keep, list_column, maybe_member, membership_bits, read_table, small_batches
from tradelake.llm.words import NOT_WORD, WordHasher, mix, plain_text

# Masks over consecutive words: 1 is compared, 0 ignored. Whichever words of a
# window are changed, if ``AGREE`` of them stay, one of the masks fits somewhere.
MASKS = ("110111", "11011011", "110100011", "1110010111", "110100110111")
# Words over which an overlap is measured (a shorter test item: all its words),
# and the share of them that must agree.
WINDOW = 20
AGREE = 0.8
# Test items of fewer words are too short to tell from chance.
SHORTEST_ITEM = 8


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Where ``docs`` repeat passages of ``benchmark``.

    An item leaks into a document if, in some window of ``WINDOW`` words of the
    item (all words of a shorter one), at least ``AGREE`` of the words stand at
    the same places in the document. Words are runs of letters and digits
    without regard to case. Items of fewer than ``SHORTEST_ITEM`` words are
    too short to tell from chance and match nothing, as do null and empty
    texts. Returns one row per distinct document and item: ``row_key`` (a hash of
    id and text), the id column, ``item`` (the item's id), ``word_start`` (the
    document's word where the best window begins), ``window`` and ``agreeing``
    words. Rows with null ids take part; repeated documents count once; other
    columns are ignored.
    """
    items = benchmark.select(F.col(item_column).alias("item"), plain_text(item_text_column).alias("text"))
    items = keep(items.mapInArrow(_item_seeds, _item_schema(items)), "test-items")
    long_enough = items.where(F.size("words") >= SHORTEST_ITEM)
    seeds = long_enough.select("item", "words", F.posexplode("seeds").alias("place", "seed")).where("seed <> 0")
    seeds = seeds.select("seed", "item", (F.col("place") % F.size("words")).cast("int").alias("item_at"))
    known = docs.sparkSession.sparkContext.broadcast(membership_bits(seeds, "seed"))

    rows = docs.select(
        F.xxhash64(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("id"),
        plain_text(text_column).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_WORD)
        for batch in batches:
            for piece in small_batches(batch):
                yield _passages_with_hits(piece, hasher, known.value)

    columns = f"row_key long, id {id_type}, begin int, words array<long>, seeds array<long>, places array<long>"
    found = keep(rows.mapInArrow(passages, columns).dropDuplicates(["row_key", "begin"]), "passages")
    hits = found.select("row_key", "begin", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    hits = hits.select("row_key", "begin", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    shifts = hits.join(seeds, "seed").select("row_key", "begin", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    shifts = keep(shifts.distinct(), "alignments")
    aligned = shifts.join(found.select("row_key", "id", "begin", "words"), ["row_key", "begin"]).join(
        items.select("item", F.col("words").alias("item_words")), "item"
    )
    columns = f"row_key long, id {id_type}, item {_type(items, 'item')}, word_start long, window int, agreeing int"
    best = aligned.select("row_key", "id", "item", "begin", "shift", "words", "item_words").mapInArrow(_compare, columns)
    best = best.groupBy("row_key", "item").agg(
        F.max_by(F.struct("id", "word_start", "window", "agreeing"), F.struct("agreeing", -F.col("word_start"))).alias("best")
    )
    return best.select(
        "row_key", F.col("best.id").alias(id_column), "item", "best.word_start", "best.window", "best.agreeing"
    )


def without_leaks(docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``leaked_passages`` found nothing."""
    leaked = keep(leaks.select(F.col("row_key").alias("_leaked_key")).distinct(), "leaked")
    keyed = docs.withColumn("_row_key", F.xxhash64(id_column, text_column))
    return keyed.join(leaked, F.col("_row_key") == F.col("_leaked_key"), "left_anti").drop("_row_key")


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _item_schema(items: DataFrame) -> str:
    return f"item {_type(items, 'item')}, words array<long>, seeds array<long>"


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each test item and its hashes, mask by mask and word by word;
    0 where a mask does not fit."""
    hasher = WordHasher(NOT_WORD)
    for batch in batches:
        for piece in small_batches(batch):
            words, bounds = hasher.hash_texts(piece.column("text"))
            seeds = _seeds(words, bounds)
            spans = list(zip(bounds[:-1], bounds[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("item"),
                    list_column([words[a:b] for a, b in spans]),
                    list_column([np.concatenate([s[a:b] for s in seeds]) for a, b in spans]),
                ],
                ["item", "words", "seeds"],
            )


def _seeds(words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Per mask a hash for every word it can start at, 0 near a text's end."""
    weights = mix(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    found = []
    for number, mask in enumerate(MASKS):
        total = np.full(len(words), weights[-1 - number], np.uint64)
        for i, compared in enumerate(mask):
            if compared == "1":
                total[: max(0, len(words) - i)] += words[i:] * weights[i]
        found.append(np.where(left >= len(mask), mix(total), np.uint64(0)))
    return found


def _passages_with_hits(batch: pa.RecordBatch, hasher: WordHasher, known: np.ndarray) -> pa.RecordBatch:
    """The parts of the texts around words whose seeds a test item may have.

    Hits whose surroundings touch share one part, so a leaked passage is sent
    once and not once for each of its words.
    """
    words, bounds = hasher.hash_texts(batch.column("text"))
    seeds = _seeds(words, bounds)
    hits = [np.flatnonzero(maybe_member(known, s) & (s != 0)) for s in seeds]
    at = np.concatenate(hits)
    seed = np.concatenate([s[h] for s, h in zip(seeds, hits, strict=True)])
    order = np.argsort(at, kind="stable")
    at, seed = at[order], seed[order]
    text = np.searchsorted(bounds, at, side="right") - 1
    apart = np.ones(len(at), bool)
    apart[1:] = (text[1:] != text[:-1]) | (at[1:] - at[:-1] > 2 * WINDOW)
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(at))[: len(first)]
    begin = np.maximum(at[first] - WINDOW, bounds[text[first]])
    end = np.minimum(at[last - 1] + 2 * WINDOW, bounds[text[first] + 1])
    rows = pa.array(text[first])
    return pa.RecordBatch.from_arrays(
        [
            batch.column("row_key").take(rows),
            batch.column("id").take(rows),
            pa.array((begin - bounds[text[first]]).astype(np.int32)),
            list_column([words[a:b] for a, b in zip(begin, end, strict=True)]),
            list_column([seed[a:b] for a, b in zip(first, last, strict=True)]),
            list_column([at[a:b] - s for a, b, s in zip(first, last, begin, strict=True)]),
        ],
        ["row_key", "id", "begin", "words", "seeds", "places"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the alignments with a window in which enough words agree."""
    for batch in batches:
        found = []
        for i in range(len(batch)):
            words, item = (batch.column(c)[i].values.to_numpy() for c in ("words", "item_words"))
            shift = batch.column("shift")[i].as_py()
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            same = np.zeros(len(item) + 1, np.int64)
            same[1 + low : 1 + high] = words[low + shift : high + shift] == item[low:high]
            same = np.cumsum(same)
            window = min(WINDOW, len(item))
            agreeing = same[window:] - same[:-window]
            best = int(agreeing.argmax())
            if agreeing[best] >= AGREE * window:
                start = max(0, batch.column("begin")[i].as_py() + shift + best)
                found.append((i, start, window, int(agreeing[best])))
        rows, starts, windows, counts = zip(*found, strict=True) if found else ((), (), (), ())
        kept = batch.select(["row_key", "id", "item"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(starts, pa.int64()), pa.array(windows, pa.int32()), pa.array(counts, pa.int32())],
            ["row_key", "id", "item", "word_start", "window", "agreeing"],
        )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat passages of the benchmark, and which."""
    leaks = leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.col("item").alias("item_id"), "word_start", "window", "agreeing")
