"""Spelling variants: rare words next to a frequent one, a letter apart.

One inserted, deleted or replaced letter changes the letter counts of a word by
two at most: one count up, one down. Words are therefore points in the space of
letter counts, kept in k-d trees, one set of trees per word length. A word asks
the trees of its own length and of the two next to it, and enters a box only if
one count up and one count down lead into it; what it finds there is compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.tables import keep, small_batches

# A run of Latin letters; the second range also holds the two signs between them.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words that one task indexes, and words in the last boxes of its tree.
CELL_WORDS = 30_000
BOX_WORDS = 32
# Words drawn to place the borders between tasks, at least; every word is indexed.
SAMPLE_WORDS = 100_000
# Letters compared at once.
COMPARED = 4 << 20

# Counts: a to z have their own, other characters share 64 by their code.
DIMENSIONS = 26 + 64
# What may still change on the way to a box: nothing yet, or no change at all.
FREE, FIXED = -1, -2


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The letter runs of whole texts with their number of occurrences
    (word, n), capitals A to Z made small. Null and empty texts have none."""
    text = F.translate(F.col(text_column), CAPITALS, CAPITALS.lower())
    runs = F.explode(F.regexp_extract_all(text, F.lit(f"({LETTERS})"))).alias("word")
    return docs.select(runs).groupBy("word").agg(F.count("*").alias("n"))


def spelling_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Lead each word to the form it is probably a misspelling of.

    ``words`` has one row per word (word, n). Words are near if they differ by
    exactly one inserted, deleted or replaced character. The form of a word is
    its near word with the largest n (of several the first in code-point
    order) if that is at least ``factor`` times its own n, else null; ``root``
    follows the forms to the last. ``factor`` must be 2 or more.

    Returns word, form, root, n, n_near (how many near words) and form_n. Null
    and empty words are left out; an empty table gives an empty one; words of
    any length are compared whole.
    """
    words = keep(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")), "words")
    near = near_words(words)
    best = F.min(F.when(F.col("near_n").isNotNull(), F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))))
    found = (
        words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
        .unionByName(near)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
        .withColumn("best", F.when(-F.col("best.order") >= factor * F.col("n"), F.col("best")))
        .select("word", "best.form", "n", "n_near", (-F.col("best.order")).alias("form_n"))
    )
    found = keep(found, "forms")
    roots = last_forms(found.where("form is not null").select("word", "form"))
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the end: (word, root). Each round doubles the
    length of the way covered, and the way itself is short, because a form is
    at least twice as frequent as its word."""
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = keep(roots.join(onward, "root", "left").select("word", "root", "next"), "roots")
        if longer.where("next is not null").isEmpty():
            return longer.select("word", "root")
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word and cell with near words: how many there are and the most
    frequent one (word, n, n_near, near, near_n).

    Cells are the boxes of a k-d tree per length, cut by a sample of the words
    so that each holds about CELL_WORDS. A word is stored in one cell and asks
    every cell that one edit can reach.
    """
    total = words.count()
    wanted = max(SAMPLE_WORDS, total // 600)
    share = min(1.0, wanted / max(total, 1))
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = drawn.select("word", F.char_length("word").alias("length")).toPandas()
    trees = {
        int(length): KdTree(letter_counts(letter_codes(group["word"])), max(1, int(CELL_WORDS * share)))
        for length, group in sample.groupby("length")
    }
    root = KdTree(np.zeros((0, DIMENSIONS), np.uint8), 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 20_000):
                yield from _to_cells(part.to_pandas(), trees, root)

    sent = words.mapInArrow(send, "length int, cell int, shift int, word string, n long")
    return sent.groupBy("length", "cell").applyInPandas(_search_cell, "word string, n long, n_near long, near string, near_n long")


def _to_cells(words: pd.DataFrame, trees: dict[int, KdTree], root: KdTree) -> Iterator[pa.RecordBatch]:
    """Each word once to its own cell (shift null) and once to every cell it asks."""
    for length, group in words.groupby(words["word"].str.len()):
        counts = letter_counts(letter_codes(group["word"]))
        for shift, up, down in ((None, FIXED, FIXED), (-1, FIXED, FREE), (0, FREE, FREE), (1, FREE, FIXED)):
            kept_at = int(length) + (shift or 0)
            for cell, asking in trees.get(kept_at, root).reach(counts, up, down):
                yield pa.RecordBatch.from_pydict(
                    {
                        "length": pa.array(np.full(len(asking), kept_at, np.int32)),
                        "cell": pa.array(np.full(len(asking), cell, np.int32)),
                        "shift": pa.array([shift] * len(asking), pa.int32()),
                        "word": pa.array(group["word"].to_numpy()[asking], pa.string()),
                        "n": pa.array(group["n"].to_numpy()[asking]),
                    }
                )


def _search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Index the words stored in a cell and answer those that ask it."""
    own = rows[rows["shift"].isna()].sort_values("word")
    out = []
    if len(own):
        stored = letter_codes(own["word"])
        tree = KdTree(letter_counts(stored), BOX_WORDS)
        for shift, up, down in ((-1, FIXED, FREE), (0, FREE, FREE), (1, FREE, FIXED)):
            asking = rows[rows["shift"] == shift]
            for _, same_length in asking.groupby(asking["word"].str.len()):
                out.append(_answers(same_length, own, stored, tree, up, down))
    columns = ["word", "n", "n_near", "near", "near_n"]
    return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)


def _answers(asking: pd.DataFrame, own: pd.DataFrame, stored: np.ndarray, tree: KdTree, up: int, down: int) -> pd.DataFrame:
    codes = letter_codes(asking["word"])
    counts = letter_counts(codes)
    marks, stored_marks = letter_marks(counts), letter_marks(tree.points)
    n = own["n"].to_numpy()
    # One number per stored word: the largest n first, then the first in order.
    rank = n * len(own) + np.arange(len(own))[::-1]
    n_near = np.zeros(len(asking), np.int64)
    best = np.full(len(asking), -1)
    for box, reached in tree.reach(counts, up, down):
        inside = tree.members[box]
        differing = np.bitwise_count(marks[reached][:, None] ^ stored_marks[inside][None, :])
        a, b = np.nonzero(differing <= 2)
        a, b = reached[a], inside[b]
        step = max(1, COMPARED // codes.shape[1])
        for i in range(0, len(a), step):
            one_edit = one_letter_apart(codes[a[i : i + step]], stored[b[i : i + step]])
            x, y = a[i : i + step][one_edit], b[i : i + step][one_edit]
            np.add.at(n_near, x, 1)
            np.maximum.at(best, x, rank[y])
    some = np.flatnonzero(n_near)
    return pd.DataFrame(
        {
            "word": asking["word"].to_numpy()[some],
            "n": asking["n"].to_numpy()[some],
            "n_near": n_near[some],
            "near": own["word"].to_numpy()[len(own) - 1 - best[some] % len(own)],
            "near_n": best[some] // len(own),
        }
    )


def letter_codes(words: pd.Series) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word; counts stop at 255, which
    brings words nearer to each other but never further apart."""
    small = (codes >= 97) & (codes < 123)
    dimension = np.where(small, codes - 97, 26 + codes % 64)
    counts = np.zeros((len(codes), DIMENSIONS), np.uint8)
    row = np.arange(len(codes))
    for column in dimension.T:
        now = counts[row, column]
        counts[row, column] = np.where(now < 255, now + 1, now)
    return counts


def letter_marks(counts: np.ndarray) -> np.ndarray:
    """64 bits per word. The first, second, ... occurrence of each letter flips
    one bit, so one letter more or less changes one bit at most."""
    marks = np.zeros(len(counts), np.uint64)
    for occurrence in range(int(counts.max(initial=0))):
        for letter in np.flatnonzero((counts > occurrence).any(axis=0)):
            bit = np.uint64((letter * 5 + occurrence * 29) % 64)
            marks ^= (counts[:, letter] > occurrence).astype(np.uint64) << bit
    return marks


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two code matrices differ by exactly one edit; the lengths
    of the words differ by one at most."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


class KdTree:
    """Boxes of points with whole coordinates, at most ``size`` points in each
    unless they are equal. ``members`` lists the points of every box."""

    def __init__(self, points: np.ndarray, size: int):
        self.points = points
        self.members: list[np.ndarray] = []
        # Per node: coordinate, largest value on the left, left and right node;
        # boxes have the coordinate -1 and their number as left node.
        self.nodes: list[tuple[int, int, int, int]] = []
        self._cut(np.arange(len(points)), size)

    def _cut(self, inside: np.ndarray, size: int) -> int:
        node = len(self.nodes)
        self.nodes.append((-1, 0, len(self.members), 0))
        if len(inside) > size:
            values = self.points[inside]
            tops = range(min(int(values.max()), 4))
            larger = np.array([(values > top).sum(axis=0) for top in tops]).reshape(-1, self.points.shape[1])
            balance = np.minimum(larger, len(inside) - larger)
            top, letter = np.unravel_index(balance.argmax(), balance.shape)
            if balance[top, letter]:
                right = values[:, letter] > top
                self.nodes[node] = (int(letter), int(top), self._cut(inside[~right], size), self._cut(inside[right], size))
                return node
        self.members.append(inside)
        return node

    def reach(self, points: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the points that reach it: those inside, and with
        ``up`` or ``down`` FREE also those that one coordinate raised or
        lowered by 1 (or one of each) would bring inside."""
        count = len(points)
        stack = [(0, np.arange(count), np.full(count, up, np.int16), np.full(count, down, np.int16))]
        while stack:
            node, who, raised, lowered = stack.pop()
            if not len(who):
                continue
            letter, top, left, right = self.nodes[node]
            if letter < 0:
                yield left, who
                continue
            value = points[who, letter].astype(np.int16) + (raised == letter) - (lowered == letter)
            over = value > top
            to_left = ~over | ((value == top + 1) & (lowered == FREE))
            to_right = over | ((value == top) & (raised == FREE))
            stack.append((left, who[to_left], raised[to_left], np.where(over, letter, lowered)[to_left].astype(np.int16)))
            stack.append((right, who[to_right], np.where(over, raised, letter)[to_right].astype(np.int16), lowered[to_right]))
