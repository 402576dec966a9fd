"""Token counts of whole texts under a unigram vocabulary.

A word's best split into vocabulary pieces is found by dynamic programming from
its beginning. The steps depend only on the letters so far, so the words of a
task form a trie whose nodes hold the best score up to them: words with a
common beginning share its steps, and a repeated word costs one lookup.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import read_table

# Nodes after which a task's trie starts anew with the next text; bounds its memory.
TRIE_NODES = 800_000
WORD_START = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece vocabulary with log probabilities.

    The file ranks its pieces by frequency; a piece's probability is taken as
    proportional to 1 / (rank + 10), the usual law of word frequencies.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=lambda i: -model.get_score(i))
    total = sum(1 / (rank + 10) for rank in range(len(plain)))
    return {model.id_to_piece(i): -math.log((rank + 10) * total) for rank, i in enumerate(plain)}


class WordTrie:
    """Token counts of words, computed once per shared beginning.

    A character outside the vocabulary becomes one token per UTF-8 byte, each
    less likely than any piece.
    """

    def __init__(self, scores: dict[str, float]):
        # Pieces with their scores, and the other endings of pieces without one:
        # where a string is neither, no longer one can be a piece either.
        self.endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
        self.endings |= scores
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0]
        self.tokens = [0]
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """The number of pieces in the likeliest split of each word, summed over
        a text; among equally likely splits that with the shortest last piece."""
        if len(self.best) > TRIE_NODES:
            self._clear()
        known, total = self.known, 0
        for word in text.split():
            found = known.get(word)
            if found is None:
                found = known[word] = self._insert(WORD_START + word)
            total += found
        return total

    def _insert(self, word: str) -> int:
        path = [0]
        for end, letter in enumerate(word, 1):
            node = self.children.get((path[-1], letter))
            if node is None:
                node = self.children[path[-1], letter] = len(self.best)
                size = len(letter.encode("utf-8", "replace"))
                score, tokens = self.best[path[-1]] + size * self.byte_score, self.tokens[path[-1]] + size
                for begin in range(end - 1, -1, -1):
                    piece = self.endings.get(word[begin:end], math.inf)
                    if piece == math.inf:
                        break
                    if piece is not None and self.best[path[begin]] + piece > score:
                        score, tokens = self.best[path[begin]] + piece, self.tokens[path[begin]] + 1
                self.best.append(score)
                self.tokens.append(tokens)
            path.append(node)
        return self.tokens[path[-1]]


def count_tokens(docs: DataFrame, scores: dict[str, float], text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``; a column of that name is replaced.

    Texts are split at white space and each word counts by itself. Null, empty
    and blank texts have 0 tokens. Nothing is shuffled: each task keeps a trie
    of its own words.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(scores)

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = WordTrie(vocabulary.value)
        for texts in columns:
            yield pa.array([trie.count(text or "") for text in texts.to_pylist()], pa.int64())

    return docs.withColumn("n_tokens", F.arrow_udf(count, "long")(F.col(text_column).cast("string")))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The token count of every document under a public vocabulary file, by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, piece_scores(path)).select("doc_id", "n_tokens")
