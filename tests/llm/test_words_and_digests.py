"""Spelling variants, the Merkle manifest and byte-pair encoding against
brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest

from tradelake.llm import bpe, manifest, spelling


def near_by_force(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter leads from a to b."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_force(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if near_by_force(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x), default=None) for w, v in near.items()}
    form = {w: b if b is not None and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("cell", [spelling.CELL_WORDS, 40])
def test_variants_match_all_pairs(spark, monkeypatch, cell):
    """Also with cells so small that words must ask their neighbours."""
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "BOX_WORDS", 3)
    rng = random.Random(5)
    words = {"".join(rng.choice("aabcé") for _ in range(rng.choice((2, 5, 6, 7)))) for _ in range(500)} | {"x" * 400, "x" * 401, "y"}
    counts = {w: rng.choice((1, 2, 3, 4, 9, 30)) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert got == variants_by_force(counts)


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_letter_runs_with_small_ascii_capitals(spark):
    docs = spark.createDataFrame([("Über-über ÜBeR", "own"), (None, "own"), ("", "own"), ("a1A 漢 a", "own")], "text string, word string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("Über", 2), ("über", 1), ("a", 3)}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_force(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("levels", [8, 1])
def test_manifest_matches_a_tree_built_at_once(spark, monkeypatch, levels):
    """Also with superblocks of three leaves, which take several rounds."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sources = [None] * 2 + ["a"] + ["b"] * 9 + ["z"] * 28 + ["é"] * 4
    rows = [(s, i if i % 11 else None, digest(str(i)), digest(str(i)) if i % 4 else digest("changed") if i % 8 else None) for i, s in enumerate(sources)]
    rows.append(rows[-1])  # a repeated row
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, received string")
    got = manifest.merkle_manifest(table).collect()

    def order(row):
        return (row[1] is not None, row[1] or 0, row[2])

    trees = {s: tree_by_force([r[2] for r in sorted((r for r in rows if r[0] == s), key=order)]) for s in dict.fromkeys(sources)}
    root = tree_by_force([tree[-1][0] for tree in trees.values()])[-1][0]
    assert sorted((r["leaf"], r["subroot"]) for r in got) == sorted((r[2], trees[r[0]][-1][0]) for r in rows)
    received = {r[2]: r[3] for r in rows}
    for row in got:
        assert row["root"] == root == manifest.fold(row["leaf"], row["proof"])
        assert row["verified"] == (received[row["leaf"]] == row["leaf"])
        assert row["folded_root"] == (received[row["leaf"]] and manifest.fold(received[row["leaf"]], row["proof"]))


def test_a_manifest_of_nothing_is_empty(spark):
    table = spark.createDataFrame([], "source string, doc_id long, leaf string, received string")
    assert manifest.merkle_manifest(table).count() == 0


def test_leaf_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é"), (1, None), (1, "-"), (None, "")], "a long, b string")
    got = [r[0] for r in rows.select(manifest.leaf_digest("a", "b")).collect()]
    assert got == [digest("1:1", "2:é"), digest("1:1", "-"), digest("1:1", "1:-"), digest("-", "0:")]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary)
    rng = random.Random(6)
    texts = ["", " \n", "It's THE thing", "x" * 3000, "a<|endoftext|>b <|startoftext|", "ΑΣ É ﬁ İ 漢字🙂", "a\x1cb \x85c", "''s't1²3"]
    texts += ["".join(rng.choice(letters) for _ in range(60)) for letters in ("ab", "thein ", "the é'1ß.") for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*texts, None])], "doc_id long, text string, token_ids string")
    encoded = bpe.encode_texts(docs, vocabulary)
    got = encoded.withColumn("decoded", bpe.decode_ids(encoded, vocabulary)).orderBy("doc_id").collect()
    for row, text in zip(got, [*texts, ""], strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_memory_of_words_starts_anew(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    encoder, fresh = bpe.WordEncoder(vocabulary), bpe.WordEncoder(vocabulary)
    for text in ("the thing then", "other words there", "the thing then"):
        assert np.array_equal(encoder.encode([text])[0], fresh.encode([text])[0])


def test_odd_ids_are_passed_over(spark, vocabulary):
    rows = spark.createDataFrame([([518, -1, None, 10**6, 518],), ([],), (None,)], "token_ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode_ids(rows, vocabulary)).collect()] == ["the</w> the</w>", "", None]


def test_counts_stop_without_parting_words():
    codes = spelling.letter_codes(pd.Series(["a" * 300, "a" * 299 + "b"]))
    counts = spelling.letter_counts(codes)
    assert counts[:, :2].tolist() == [[255, 0], [255, 1]]
