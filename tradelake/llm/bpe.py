"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

The merges of a word leave one token at its end, and what stands before that
token is encoded as if the word ended there. So the last token of every
beginning of a word describes the encoding of all of them. The distinct words
of a batch form a trie; it is walked depth first, the last token of each node
follows from those above it, and a beginning that many words share is encoded
once. Sorting the words puts them in the order of that walk, so that only the
path to the current node is held, however many or long the words are.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import read_table

# Distinct words that a task remembers, and characters whose words it encodes
# together; they bound its memory.
REMEMBERED = 250_000
SLICE = 1 << 20
# The words of Latin-1 text in small letters, as the vocabulary's split pattern
# cuts them: endings, letters, single digits, other signs without white space.
LETTER, DIGIT, SPACE = r"a-zªµºß-öø-ÿ", r"0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^{SPACE}{LETTER}{DIGIT}]+")
WORD_END = "</w>"
# One character for the end of a word; texts reach the merges without white space.
END = "\n"


class WordEncoder:
    """Encodes texts under a vocabulary file whose merges mark the end of words."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        model = json.loads(vocabulary)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"the vocabulary must be a byte-pair encoding with word ends {WORD_END}")
        ids = {token.replace(WORD_END, END): i for token, i in model["vocab"].items()}
        # Tokens with their ids, and the other endings of tokens without one:
        # where a string is neither, no longer one can be a token either.
        self.endings: dict[str, int | None] = {t[i:]: None for t in ids for i in range(1, len(t))}
        self.endings |= ids
        self.length = {i: len(token.rstrip(END)) for token, i in ids.items()}
        self.longest = max(self.length.values())
        self.ids = ids
        # The token that a token and one more letter make, where there is one.
        self.longer: dict[tuple[int, str], int] = {}
        for token, i in ids.items():
            cut = -2 if token[-1] == END else -1
            if token[:cut] in ids:
                self.longer[ids[token[:cut]], token[cut:]] = i
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (part.replace(WORD_END, END) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.rank[ids[left], ids[right]] = rank
            self.made[ids[left + right]] = (rank, ids[left], ids[right])
        self.special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
        self.special_token = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # Bytes as the vocabulary writes them: printable ones as themselves, the
        # others as letters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in plain)
        self.byte_letters = {b: chr(256 + i) for i, b in enumerate(others)}
        self._forget()

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text begins (one
        more entry marks the end of the last)."""
        found, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        group: list[str] = []
        length = 0
        for text in chain(texts, [None]):
            if text is None or length + len(text) > SLICE:
                ids, ends = self._encode_slice(group)
                found.append(ids)
                sizes.append(np.diff(ends))
                group, length = [], 0
            if text is not None:
                group.append(text)
                length += len(text)
        return np.concatenate(found), np.cumsum(np.concatenate(sizes))

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self._cut(text) for text in texts]
        if len(self.words) > REMEMBERED:
            self._forget()
        self._encode_words(set(chain.from_iterable(split)).difference(self.words))
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        ends = np.frombuffer(self.ends, np.int64)
        begin, size = ends[words], ends[words + 1] - ends[words]
        after = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(begin - after[:-1], size) + np.arange(after[-1])
        return np.frombuffer(self.tokens, np.int32)[at], after[np.cumsum([0, *map(len, split)])]

    def _forget(self) -> None:
        # Known words by number, their tokens in a row (the first belongs to
        # none), where those of each word end, and which tokens stay apart.
        self.words: dict[str, int] = {}
        self.tokens, self.ends = array("i", [0]), array("q", [1])
        self.stable: dict[tuple[int, int], bool] = {}
        for token, i in self.special.items():
            self._remember(token, [i])

    def _remember(self, word: str, tokens: list[int]) -> None:
        self.words[word] = len(self.words)
        self.tokens.extend(tokens)
        self.ends.append(len(self.tokens))

    def _cut(self, text: str) -> list[str]:
        """The words of a text in small letters, and its special tokens."""
        words: list[str] = []
        begin = 0
        for found in self.special_token.finditer(text):
            words += self._words(text[begin : found.start()])
            words.append(found[0])
            begin = found.end()
        rest = self._words(text[begin:])
        return words + rest if words else rest

    def _words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            # The vocabulary's own rules for all other characters.
            normal = self.library.normalizer.normalize_str(text)
            cuts = (at for _, at in self.library.pre_tokenizer.pre_tokenize_str(normal))
            return [normal[begin:end] for begin, end in cuts]
        return LATIN_WORD.findall(text.lower())

    def _encode_words(self, words: set[str]) -> None:
        """Walk the trie of ``words`` depth first."""
        written = {word.encode().decode("latin-1").translate(self.byte_letters): word for word in words}
        length, longer, ids, stable = self.length, self.longer, self.ids, self.stable
        # Last token of each node on the path, from its first letter down.
        path: list[int] = []
        before = ""
        for word in sorted(written):
            while not word.startswith(before):
                before = before[:-1]
            known = len(before)
            del path[known:]
            for end, letter in enumerate([*word[known:-1], word[-1] + END], known + 1):
                # Mostly the letter joins the token before it or stays alone.
                token = longer.get((path[-1], letter)) if path else ids.get(letter)
                if token is None or not ((rest := end - length[token]) <= 0 or stable.get((path[rest - 1], token))):
                    token = ids.get(letter)
                    if not stable.get((path[-1], token)):
                        token = self._last_token(word[max(0, end - self.longest) : end] + letter[1:], path)
                path.append(token)
            tokens, at = [], len(word)
            while at:
                tokens.append(path[at - 1])
                at -= length[tokens[-1]]
            self._remember(written[word], tokens[::-1])
            path.pop()
            before = word[:-1]

    def _last_token(self, text: str, path: list[int]) -> int:
        """The token that ends the encoding of ``text``, given the last tokens
        of its beginnings: the only one that stays apart from the token before."""
        for begin in range(len(text) - 1, -1, -1):
            token = self.endings.get(text[begin:], -1)
            if token == -1:
                break
            if token is not None:
                rest = len(path) + 1 - self.length[token]
                if not rest or self._stay_apart(path[rest - 1], token):
                    return token
        raise ValueError(f"the vocabulary has no token for {text[-2:]!r}")

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.stable:
            self.stable[pair] = self._no_merge_between(left, right)
        return self.stable[pair]

    def _no_merge_between(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens come out of the merges as they are.

        Merges are undone from the last one back. If the tokens then at the
        border could merge before the undone merge took place, they would have.
        """
        never = len(self.rank)
        undone, on_right = never, False
        while True:
            across = self.rank.get((left, right), never)
            # Of equal merges the leftmost comes first.
            if across < undone or (across == undone != never and on_right):
                return False
            of_left, of_right = self.made.get(left, (-1, 0, 0)), self.made.get(right, (-1, 0, 0))
            undone, on_right = max(of_left[0], of_right[0]), of_right[0] >= of_left[0]
            if undone < 0:
                return True
            if on_right:
                right = of_right[1]
            else:
                left = of_left[2]


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int); a column of that name is
    replaced. ``vocabulary`` is the content of a tokenizer file.

    Null, empty and blank texts have no tokens. Special tokens written in a
    text count as such. Nothing is shuffled; each task remembers its words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(shared.value)
        for texts in columns:
            ids, ends = encoder.encode(text or "" for text in texts.to_pylist())
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.col(text_column).cast("string")))


def decode_ids(docs: DataFrame, vocabulary: str, ids_column: str = "token_ids") -> Column:
    """The text of token ids: the vocabulary names no decoder, so tokens are
    written as they are, a space between them. Ids outside the vocabulary and
    null ids are passed over; no ids give an empty text, null stays null."""
    model = json.loads(vocabulary)
    names = model["model"]["vocab"] | {token["content"]: token["id"] for token in model["added_tokens"]}
    written: list[str | None] = [None] * (max(names.values()) + 1)
    for name, i in names.items():
        written[i] = name
    shared = docs.sparkSession.sparkContext.broadcast(written)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.string())
        for lists in columns:
            flat, ends = lists.flatten(), np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
            known = pc.and_kleene(pc.greater_equal(flat, 0), pc.less(flat, len(tokens)))
            words = tokens.take(pc.if_else(known, flat, None))
            kept = np.concatenate(([0], np.cumsum(pc.is_valid(words).to_numpy(zero_copy_only=False))))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), words.drop_null()), " ")
            yield pc.if_else(lists.is_valid(), texts, None)

    return F.arrow_udf(decode, "string")(F.col(ids_column))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them,
    by default under ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(docs, vocabulary), 256).alias("decoded_sha256"),
    )
