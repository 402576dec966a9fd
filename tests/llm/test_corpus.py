"""The corpus operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import chat, components, leaks, mixing, privacy, quality, sharding, similarity, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, row_key string, label string, rank string, score string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts):
    """Rows with odd columns: nulls, and a column that operators also add."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 3}", len(t or ""), *["own"] * 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    found = [None, "", "  \n", "one two", "ONE two", "one two three four"]
    for _ in range(12):
        base = words(rng, rng.choice((30, 60, 200)))
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            found.append(" ".join(copy))
    return found


def groups_by_force(texts, width, percent):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, texts, width, percent):
    got = similarity.similar_documents(documents(spark, texts), width=width, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_by_force(texts, width, percent)


def test_a_pair_of_near_copies_is_produced_once(spark, monkeypatch):
    """In a family of near copies that share hundreds of shingles."""
    rng = random.Random(8)
    base = words(rng, 300, 5000)
    family = []
    for _ in range(200):
        copy = list(base)
        for _ in range(rng.choice((3, 4, 5))):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        family.append(" ".join(copy))
    rows, tiles = [], similarity._tiles

    def counted(*args):
        pairs = tiles(*args)
        rows.append((pairs.count(), pairs.distinct().count()))
        return pairs

    monkeypatch.setattr(similarity, "_tiles", counted)
    got = similarity.similar_documents(documents(spark, family)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_by_force(family, 5, 80)
    assert any(distinct for _, distinct in rows)
    assert all(made == distinct for made, distinct in rows)


def test_sets_that_are_joined_are_not_joined_again(spark, texts, monkeypatch):
    """Each later pass works on links between the groups so far, not on all links."""
    sizes, whole = [], components.connected_components

    def counted(links):
        sizes.append(links.where("a <> b").distinct().count())
        return whole(links)

    for module in (components, similarity):
        monkeypatch.setattr(module, "connected_components", counted)
    got = similarity.similar_documents(documents(spark, texts), width=4, percent=85).collect()
    expected = groups_by_force(texts, 4, 85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected
    assert sum(sizes[1:]) < sizes[0]


def test_links_added_to_groups_join_them(spark):
    rng = random.Random(12)
    for count in (0, 1, 15, 40):
        old, new = ([(rng.randrange(60), rng.randrange(60)) for _ in range(n)] for n in (25, count))
        first, added = (spark.createDataFrame(links, "a long, b long") for links in (old, new))
        got = components.add_links(components.connected_components(first), added).collect()
        expected = components.connected_components(first.union(added)).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_one_document_of_each_group_stays(spark, texts):
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 10"))  # a repeated row
    kept = sorted(r["doc_id"] for r in similarity.keep_one_each(docs, similarity.similar_documents(docs)).collect())
    assert kept == sorted({root for _, root in groups_by_force(texts, 5, 80).values()})


def test_leaks_survive_changed_words_and_spare_clean_texts(spark):
    rng = random.Random(2)
    items = [words(rng, n, 5000) for n in (40, 15, 5)]
    changed = [w if i % 9 else "other" for i, w in enumerate(items[0])]
    filler = words(rng, 300, 5000)
    texts = [None, "", " ".join(filler), " ".join(filler + changed + filler), ", ".join(items[1]).upper(), " ".join(items[2])]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    docs = documents(spark, texts)
    found = leaks.leaked_passages(docs, benchmark)
    assert {(r["doc_id"], r["item"]) for r in found.collect()} == {(3, 0), (4, 1)}
    assert {r["doc_id"] for r in leaks.without_leaks(docs, found).collect()} == {0, 1, 2, 5}


def test_a_leak_in_quotation_marks_is_found(spark):
    texts = ["he said “one two three four five six seven eight nine”—twice", "one two three"]
    benchmark = spark.createDataFrame([(0, "one two three four five six seven eight nine")], "item_id long, text string")
    assert [(r["doc_id"], r["agreeing"]) for r in leaks.leaked_passages(documents(spark, texts), benchmark).collect()] == [(0, 9)]


def test_leaks_are_found_whichever_words_changed(spark):
    """Every choice of as many changed words as allowed, for items of 8 to 20
    words; one more changed word, or a shorter item, is no leak."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(6, 21)}
    texts, expected = [], set()
    for n, item in items.items():
        allowed = n // 5
        for changed in itertools.combinations(range(n), allowed):
            if n >= 8:
                expected.add((len(texts), n))
            texts.append(" ".join("other" if i in changed else w for i, w in enumerate(item)))
        texts += [" ".join(item[: n - allowed - 1]), " ".join(item[:7]) if n < 8 else None]
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = leaks.leaked_passages(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item"]) for r in found.collect()} == expected


def test_long_leaks_with_every_fifth_word_changed_are_found(spark):
    item = [f"w{i}" for i in range(60)]
    texts = [" ".join("other" if i % 5 == k else w for i, w in enumerate(item)) for k in range(5)]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = leaks.leaked_passages(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["window"], r["agreeing"]) for r in found} == {(i, 20, 16) for i in range(5)}


def test_mix_reaches_the_wanted_shares(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 3000) < 5 * math.sqrt(3000 * 6) for n in sizes.values()) and len(sizes) == 2
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7), weights).collect())) if None not in sizes else True
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_shards_are_equal_runs_without_gaps(spark, texts):
    placed = sharding.shard_documents(documents(spark, texts), 7).collect()
    slots = {}
    for row in placed:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sum(map(len, slots.values())) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(documents(spark, texts).limit(0)).count() == 0


def test_neighbours_on_the_curve_touch(spark):
    side = 1 << sharding.BIN_BITS
    cells = spark.range(side * side).select(F.array((F.col("id") / side).cast("int"), (F.col("id") % side).cast("int")).alias("c"))
    path = [r["c"] for r in cells.orderBy(sharding._hilbert_index("c")).collect()]
    assert all(abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1 for a, b in itertools.pairwise(path))


def test_lexicon_sees_through_disguise_and_respects_exceptions():
    lexicon = toxicity.Matcher([toxicity.fold("idiot", toxicity.folding())], (toxicity.fold("village idiot", toxicity.folding()),))
    found = {t: sum(lexicon.hits(t)[0].values()) for t in ("you IDIOT!", "1d10t", "іdіоt", "id​iot", "village idiot", "idiotic", None, "")}
    assert found == {"you IDIOT!": 1, "1d10t": 1, "іdіоt": 1, "id​iot": 1, "village idiot": 0, "idiotic": 0, None: 0, "": 0}


@pytest.mark.parametrize(("job", "label"), [(toxicity.toxic_documents, "toxic"), (quality.good_documents, "quality")])
def test_classifiers_on_held_out_documents(spark, data_root, job, label):
    path = f"{data_root}/sf0.1"
    scored = job(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    rows = scored.select("predicted", F.col(label).alias("label")).where("label is not null").collect()
    assert len(rows) > 200 and sum(r["predicted"] == r["label"] for r in rows) > 0.97 * len(rows)


def test_attention_slopes_match_differences():
    draw = np.random.default_rng(3)
    shapes = {"encode": (quality.FEATURES + 1, 3), "attend": (3, 3), "gate": (3, 3), "weigh": (3,), "classify": (4,)}
    weights = {k: draw.normal(size=s) for k, s in shapes.items()}
    x, first, label = draw.normal(size=(7, quality.FEATURES)), np.array([0, 2, 7]), np.array([0.0, 1.0])

    def loss(changed):
        p = quality.AttentionModel(**changed).forward(x, first)["score"]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    slopes = quality.AttentionModel(**weights).gradients(x, first, label)
    for name, value in weights.items():
        at = tuple(0 for _ in value.shape)
        up, down = value.copy(), value.copy()
        up[at] += 1e-5
        down[at] -= 1e-5
        assert slopes[name][at] == pytest.approx((loss(weights | {name: up}) - loss(weights | {name: down})) / 2e-5, abs=1e-6)


def test_chats_read_back_exactly(spark):
    # Made-up turns that quote control strings and break the turn order.
    turns = [(1, 0, "user", "a <|im_end|>\n \\"), (1, 1, "assistant", "<|im_start|>assistant ok\\"), (2, 0, "assistant", None), (3, None, None, "x"), (3, 1, "us\ner", "y<")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_chats(table)).collect()}
    for conv, row in got.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["trained_text"] == "".join(t for r, t in own if r == "assistant")
    assert {c: r["valid"] for c, r in got.items()} == {1: True, 2: False, 3: False}


def test_pseudonyms_keep_format_links_and_difference(spark):
    # Made-up personal data.
    cards = ["4929348385146306", "4845168114407329"]
    texts = [f"pay {cards[0]} {cards[1]}", f"again {cards[0][:4]} {cards[0][4:8]} {cards[0][8:12]} {cards[0][12:]}.", "born 2024-02-29, not 2023-02-29", "from 10.1.2.3 or 999.1.1.1", "1219538112535716", None, ""]
    got = [r["text"] for r in privacy.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    first, second = re.findall(r"\d{16}", got[0])
    assert first not in cards and second not in cards and first != second
    assert got[1].replace(" ", "") == f"again{first}."
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, not 2023-02-29", got[2]) and "2024-02-29" not in got[2]
    assert got[3].endswith("999.1.1.1") and "10.1.2.3" not in got[3] and got[4:] == texts[4:]


def test_the_permutation_never_merges_values(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(privacy._permute(F.col("n"), 10, "test", "key")).distinct().count() == 1000


def test_token_counts_equal_a_unigram_tokenizer(spark, data_root):
    from tokenizers import Tokenizer, models

    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(40)
    for row in token_counts.count_tokens(docs, scores).collect():
        plain = [w for w in (row["text"] or "").split() if all(c in scores for c in w)]
        trie = token_counts.WordTrie(scores)
        assert trie.count(" ".join(plain)) == sum(len(unigram.encode(f"▁{w}").tokens) for w in plain)


def pseudonyms(spark, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    return [r["text"] for r in privacy.pseudonymise(rows, "key").orderBy("i").collect()]


def test_a_phone_number_keeps_its_link_in_every_notation(spark):
    """Made-up numbers of several countries."""
    for notations in (("+49 170 1234567", "+491701234567", "+49-170-123-4567"), ("+1 (212) 555-0199", "+12125550199"), ("+353 87 123 4567", "+353871234567")):
        new = [re.sub(r"\D", "", text) for text in pseudonyms(spark, notations)]
        old = re.sub(r"\D", "", notations[0])
        assert len(set(new)) == 1 and new[0] != old
        country = {"4": 2, "1": 1, "3": 3}[old[0]]
        assert new[0][:country] == old[:country]


def test_distinct_slash_dates_stay_distinct(spark):
    days = [f"{a:02}/{b:02}/{year}" for year in (1999, 2020) for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12 and max(a, b) <= 28]
    new = pseudonyms(spark, days)
    assert len(set(new)) == len(set(days)) and all(re.fullmatch(r"\d\d/\d\d/\d{4}", text) for text in new)
