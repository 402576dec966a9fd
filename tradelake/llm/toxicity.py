"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that look alike across scripts and digits that
stand for letters become one plain letter. An Aho-Corasick automaton then finds
all lexicon entries in one pass over the whole text. Hits inside an exception
phrase do not count, and the weight found is taken per length of text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.labelled import held_out, training_texts
from tradelake.llm.tables import read_table

# Training texts per class, lexicon entries considered, and their lengths.
PER_CLASS = 4000
CANDIDATES = 2000
LENGTHS = range(4, 13)

# Letters of other scripts that look like Latin ones, and digits that stand for
# letters; i, l and 1 are not told apart.
LOOK_ALIKES = {
    "a": "аαа@4", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еεё3", "h": "нһ", "i": "іιïl1|", "j": "ј", "k": "кκ",
    "m": "м", "o": "оοσ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "x": "хχ", "y": "уγ",
}
INVISIBLE = "­​‌‍⁠﻿"


def folding() -> dict[int, str | None]:
    """The character map that ``fold`` applies to small letters."""
    table: dict[int, str | None] = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {ord(other): letter for letter, others in LOOK_ALIKES.items() for other in others}
    table |= {0xFF41 + i: chr(97 + i) for i in range(26)}
    return table | {ord(c): None for c in INVISIBLE}


def fold(text: str, table: dict[int, str | None]) -> str:
    """Small letters without disguise, in words between single spaces."""
    return f" {' '.join(text.lower().translate(table).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Entries (folded; a space marks the edge of a word) with their weights,
    exception phrases, and the curve from weight per length to a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(density) + self.offset)))


class Matcher:
    """Finds lexicon entries and exception phrases in folded texts."""

    def __init__(self, entries: list[str], exceptions: tuple[str, ...] = ()):
        self.table = folding()
        self.automaton = ahocorasick.Automaton()
        self.words = entries
        numbers: dict[str, list[int]] = {}
        for i, entry in enumerate([*entries, *exceptions]):
            numbers.setdefault(entry, []).append(i)
        for entry, own in numbers.items():
            self.automaton.add_word(entry, (own, len(entry)))
        self.automaton.make_automaton()

    def hits(self, text: str | None) -> tuple[Counter, int]:
        """How often each entry occurs outside exceptions, and the text's length."""
        folded = fold(text or "", self.table)
        found, covered = [], []
        for end, (numbers, length) in self.automaton.iter(folded) if self.words else ():
            for number in numbers:
                (found if number < len(self.words) else covered).append((end - length + 1, end, number))
        if covered:
            found = [h for h in found if not any(a <= h[0] + 1 and h[1] - 1 <= b for a, b, _ in covered)]
        return Counter(number for _, _, number in found), len(folded)


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Learn a lexicon from training texts (text, label).

    Candidates are whole words and beginnings of words that occur in clearly
    more texts of class 1 than of class 0. A logistic model without negative
    weights weighs them. Phrases of two words
    around an entry that mark class 0 become exceptions. Without texts of both
    classes the lexicon is empty and every score is 0.
    """
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Lexicon({}, (), 0.0, -30.0)
    counted = _count_parts(texts, _word_parts).where("ones >= 5")
    rate = F.log((F.col("ones") + 1) / (sizes[1] + 2)) - F.log((F.col("zeros") + 1) / (sizes[0] + 2))
    doubt = 3 * F.sqrt(1 / (F.col("ones") + 1) + 1 / (F.col("zeros") + 1))
    best = counted.withColumn("sure", rate - doubt).where("sure > 0").orderBy(F.desc("sure"), "part").limit(CANDIDATES)
    entries = _without_doubles({r["part"]: (r["ones"], r["sure"]) for r in best.collect()})
    exceptions = _learn_exceptions(texts, entries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(entries, exceptions)
        for batch in batches:
            rows = [matcher.hits(t.as_py()) for t in batch.column("text")]
            numbers = pa.array([list(c) for c, _ in rows], pa.list_(pa.int32()))
            shares = pa.array([[1000 * n / size for n in c.values()] for c, size in rows], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), numbers, shares], ["label", "numbers", "shares"])

    rows = texts.mapInArrow(count, "label int, numbers array<int>, shares array<double>").collect()
    shares = np.zeros((len(rows), len(entries)))
    for i, row in enumerate(rows):
        shares[i, row["numbers"]] = row["shares"]
    label = np.array([row["label"] for row in rows], float)
    weights = _fit_weights(np.log1p(shares), label)
    slope, offset = _fit_curve(np.log1p(shares @ weights), label)
    return Lexicon({e: float(w) for e, w in zip(entries, weights, strict=True) if w > 0}, exceptions, slope, offset)


def _without_doubles(parts: dict[str, tuple[int, float]]) -> list[str]:
    """One entry per word family: of beginnings that occur in the same texts the
    longest, and no longer part than the surest beginning."""
    longer = Counter()
    for part, (n, _) in parts.items():
        longer[part[:-1]] = max(longer[part[:-1]], n)
    own = {p: sure for p, (n, sure) in parts.items() if longer[p] < 0.95 * n}
    return sorted(p for p, sure in own.items() if all(own.get(p[:i], 0) < sure for i in range(2, len(p))))


def _word_parts(folded: str) -> set[str]:
    """The words of a text, each with its beginnings."""
    words = set(folded.split())
    parts = {f" {w[:n]}" for w in words for n in LENGTHS if n <= len(w)}
    return parts | {f" {w} " for w in words if len(w) <= LENGTHS[-1]}


def _learn_exceptions(texts: DataFrame, entries: list[str]) -> tuple[str, ...]:
    """Phrases of an entry's word and a neighbour that are common in class 0
    and rare in class 1."""

    def phrases(folded: str) -> set[str]:
        words, found = folded.split(), set()
        for i, word in enumerate(words):
            if any(f" {word} ".startswith(e) for e in starts.get(word[:3], ())):
                found |= {f" {a} {b} " for a, b in zip(words[max(0, i - 1) : i + 1], words[i : i + 2], strict=False)}
                found |= {f" {word} {words[i + 1]} "} if i + 1 < len(words) else set()
        return found

    starts: dict[str, list[str]] = {}
    for entry in entries:
        starts.setdefault(entry[1:4], []).append(entry)
    common = _count_parts(texts, phrases).where("zeros >= 8 and zeros >= 9 * ones")
    return tuple(sorted(r["part"] for r in common.orderBy(F.desc("zeros"), "part").limit(CANDIDATES).collect()))


def _count_parts(texts: DataFrame, parts_of) -> DataFrame:
    """In how many texts of each class a part occurs: part, zeros, ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = folding(), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                counts[label].update(parts_of(fold(text, table)))
        parts = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(parts, pa.string()), *(pa.array([c[p] for p in parts], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["part", "zeros", "ones"])

    counted = texts.mapInArrow(count, "part string, zeros long, ones long")
    return counted.groupBy("part").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def _fit_weights(x: np.ndarray, label: np.ndarray, rounds: int = 1000, penalty: float = 0.0001) -> np.ndarray:
    """Logistic regression with weights of zero or more and a price on each;
    those far below the largest become zero."""
    if not x.shape[1]:
        return np.zeros(0)
    balance = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    weights, offset = np.zeros(x.shape[1]), -1.0
    last, step = weights, 4 / max(np.linalg.norm(x * np.sqrt(balance)[:, None], 2) ** 2, 1e-9)
    for i in range(rounds):
        ahead = weights + i / (i + 3) * (weights - last)
        error = (1 / (1 + np.exp(-(x @ ahead + offset))) - label) * balance
        last, weights = weights, np.maximum(0, ahead - step * (x.T @ error + penalty))
        offset -= 2 * error.sum()
    return np.where(weights > 0.05 * weights.max(), weights, 0)


def _fit_curve(density: np.ndarray, label: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, held back slightly where classes
    separate fully."""
    x = np.stack([density, np.ones_like(density)])
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(w @ x)))
        pull = 1e-3 * len(label) * w * [1, 0]
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + np.diag([1e-3 * len(label), 1e-6]), x @ (p - label) + pull)
    return float(w[0]), float(w[1])


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1); a column of that name is replaced.
    Null and empty texts get the score of a text without hits."""

    def score(texts: pa.Array) -> pa.Array:
        entries = list(lexicon.weights)
        matcher, weights = Matcher(entries, lexicon.exceptions), np.array([*lexicon.weights.values(), 0.0])
        rows = [matcher.hits(t.as_py()) for t in texts]
        density = [1000 * sum(weights[k] * n for k, n in found.items()) / size for found, size in rows]
        return pa.array(lexicon.score(np.array(density, float)))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(F.col(text_column).cast("string")))


def fitted_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents of a data folder."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return learn_lexicon(training_texts(docs, labels, "toxic", PER_CLASS))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the rows held back from learning."""
    scored = toxicity_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), fitted_lexicon(spark, data_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
