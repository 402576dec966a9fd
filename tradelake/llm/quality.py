"""Quality scores from attention over the passages of a text.

A document carries one label, but what earns it may stand in any part. So every
passage is encoded by itself, a gated attention layer learns from the document
labels which passages matter, and the weighted mean of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.labelled import held_out, training_texts
from tradelake.llm.tables import read_table, small_batches
from tradelake.llm.words import WordHasher, text_bytes

# Training texts per class; longer ones than this many passages are not learned from.
PER_CLASS = 3000
TRAINING_PASSAGES = 400
# Words per passage, and units of the hidden layers.
PASSAGE = 64
UNITS = 16

# Kinds of bytes whose shares describe a passage; all others are one more kind.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:?'\"()-", b"!", b"#$%&*@^~", b"|<>{}[]=+\\/_`", bytes(range(128, 256)))
FEATURES = len(KINDS) + 5


def passage_features(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers per passage, and where each text's passages begin.

    They say which kinds of characters a passage holds, how long its words are
    and how often words repeat. A text without words is one empty passage.
    """
    data, offsets = text_bytes(texts)
    words, bounds, at = hasher.hash_bytes(data, offsets)
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE))
    first = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    begin = bounds[text] + (np.arange(first[-1]) - first[text]) * PASSAGE
    end = np.minimum(begin + PASSAGE, bounds[text + 1])
    size = end - begin
    byte_at = np.append(at, len(data))
    low = np.where(size > 0, byte_at[begin], offsets[text])
    high = np.where(end < bounds[text + 1], byte_at[end], offsets[text + 1])
    length = np.maximum(high - low, 1)

    kind = np.full(256, len(KINDS), np.uint8)
    for number, members in enumerate(KINDS):
        kind[np.frombuffer(members, np.uint8)] = number
    kinds = kind[data]
    found = np.empty((len(text), FEATURES), np.float32)
    for number in range(len(KINDS) + 1):
        found[:, number] = 4 * _between(kinds == number, low, high) / length
    same = np.zeros((2, len(words)), bool)
    for distance in (1, 2):
        same[distance - 1, distance:] = words[distance:] == words[:-distance]
    found[:, -4] = 4 * _between(same[0], begin + 1, end) / np.maximum(size, 1)
    found[:, -3] = 4 * _between(same[1], begin + 2, end) / np.maximum(size, 1)
    found[:, -2] = np.log1p(length / np.maximum(size, 1))
    found[:, -1] = np.log1p(size) / 4
    return found, first


def _between(marks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many marks lie in each range."""
    sums = np.zeros(len(marks) + 1, np.int32)
    np.cumsum(marks, dtype=np.int32, out=sums[1:])
    low, high = np.minimum(low, len(marks)), np.minimum(high, len(marks))
    return np.maximum(sums[np.maximum(high, low)] - sums[low], 0)


@dataclass(frozen=True)
class AttentionModel:
    """Weights of the encoder, the attention and its gate, and the classifier."""

    encode: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    classify: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores per text (``score``) and all steps towards them."""
        x = np.column_stack((x, np.ones(len(x), x.dtype)))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        code = np.tanh(x @ self.encode)
        signal, gate = np.tanh(code @ self.attend), 1 / (1 + np.exp(-(code @ self.gate)))
        pull = np.exp(np.clip((signal * gate) @ self.weigh, -30, 30))
        share = pull / np.add.reduceat(pull, first[:-1])[text]
        mean = np.add.reduceat(share[:, None] * code, first[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(mean @ self.classify[:-1] + self.classify[-1], -30, 30)))
        return {"x": x, "text": text, "code": code, "signal": signal, "open": gate, "share": share, "mean": mean, "score": score}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        f = self.forward(x, first)
        error = (f["score"] - label) / len(label)
        to_mean = (error[:, None] * self.classify[:-1])[f["text"]]
        along = (to_mean * f["code"]).sum(1)
        level = np.add.reduceat(f["share"] * along, first[:-1])[f["text"]]
        to_pull = f["share"] * (along - level)
        to_signal = to_pull[:, None] * self.weigh * f["open"] * (1 - f["signal"] ** 2)
        to_gate = to_pull[:, None] * self.weigh * f["signal"] * f["open"] * (1 - f["open"])
        to_code = f["share"][:, None] * to_mean + to_signal @ self.attend.T + to_gate @ self.gate.T
        return {
            "encode": f["x"].T @ (to_code * (1 - f["code"] ** 2)),
            "attend": f["code"].T @ to_signal,
            "gate": f["code"].T @ to_gate,
            "weigh": (f["signal"] * f["open"]).T @ to_pull,
            "classify": np.append(f["mean"].T @ error, error.sum()),
        }


def learn_quality(texts: DataFrame, rounds: int = 600, rate: float = 0.02) -> AttentionModel:
    """Fit the model to training texts (text, label) by gradient descent with
    momentum and a step size per weight. The passages' numbers, not the texts,
    come to the driver; their amount is bounded by the constants above. Without
    training texts every score is one half."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            x, first = passage_features(batch.column("text"), hasher)
            rows = [x[a:b].reshape(-1) for a, b in zip(first[:-1], first[1:], strict=True)]
            column = pa.array([r if len(r) <= TRAINING_PASSAGES * FEATURES else None for r in rows], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), column], ["label", "x"])

    rows = texts.mapInArrow(describe, "label int, x array<float>").where("x is not null").toArrow()
    draw = np.random.default_rng(0)
    shapes = {"encode": (FEATURES + 1, UNITS), "attend": (UNITS, UNITS), "gate": (UNITS, UNITS), "weigh": (UNITS,), "classify": (UNITS + 1,)}
    weights = {name: draw.normal(0, 0.3, shape) for name, shape in shapes.items()}
    if not len(rows):
        return AttentionModel(**weights | {"classify": np.zeros(UNITS + 1)})
    label = rows["label"].to_numpy().astype(float)
    bags = [x.values.to_numpy().reshape(-1, FEATURES) for x in rows["x"]]
    mean, spread = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    for i in range(1, rounds + 1):
        chosen = draw.integers(0, len(bags), min(len(bags), 512))
        first = np.concatenate(([0], np.cumsum([len(bags[k]) for k in chosen])))
        slopes = AttentionModel(**weights).gradients(np.concatenate([bags[k] for k in chosen]), first, label[chosen])
        for name, slope in slopes.items():
            slope = slope + 1e-4 * weights[name]
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.01 * (slope**2 - spread[name])
            step = mean[name] / (1 - 0.9**i) / (np.sqrt(spread[name] / (1 - 0.99**i)) + 1e-8)
            weights[name] = weights[name] - rate * (1 - i / (rounds + 1)) * step
    return AttentionModel(**weights)


def quality_scores(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (0 to 1); a column of that name is replaced.
    Null, empty and blank texts get the score of an empty passage."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for column in columns:
            scores = []
            for piece in small_batches(pa.RecordBatch.from_arrays([column], ["text"]), 250):
                scores.append(model.forward(*passage_features(piece.column("text"), hasher))["score"])
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn("quality", F.arrow_udf(score, "double")(F.col(text_column).cast("string")))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, with the rows held back from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_quality(training_texts(docs, labels, "quality", PER_CLASS))
    return quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
