"""Hashes of the words of whole text columns, a batch at a time in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space and the control characters from tab to return.
WHITE_SPACE = bytes([32, *range(9, 14)])
# Every ASCII character that is neither a letter nor a digit.
NOT_WORD = bytes(c for c in range(128) if not chr(c).isalnum())

# Runs of other characters that are no letters, marks or digits: quotes, dashes, signs.
OTHER_SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"

# Bytes hashed at once; bounds the working memory for texts of any length.
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15


def plain_text(column: str) -> Column:
    """A text in small letters, with a space for every run of signs outside
    ASCII, so that ``NOT_WORD`` separates its words."""
    return F.regexp_replace(F.lower(column), OTHER_SIGNS, " ")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits text columns into words and hashes each to 64 bits.

    A word is a longest run of bytes that are no separators; ASCII capitals
    count as small letters. Null and empty texts have no words.
    """

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.separator = np.zeros(256, bool)
        self.separator[np.frombuffer(separators, np.uint8)] = True
        self.value = np.arange(1, 257, dtype=np.uint64)
        self.value[65:91] += np.uint64(32)
        self.up = self.down = np.ones(1, np.uint64)

    def hash_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and for each text where its words begin
        (one more entry marks the end of the last)."""
        return self.hash_bytes(*text_bytes(texts))[:2]

    def hash_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``hash_texts`` for texts laid end to end; also returns the byte
        at which each word begins."""
        hashes, starts, begin = [], [], 0
        while begin < len(data):
            end = self._word_end(data, min(begin + PIECE, len(data)))
            piece, at = self._hash_piece(data[begin:end], offsets - begin)
            hashes.append(piece)
            starts.append(at + begin)
            begin = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
        at = np.concatenate(starts)
        return np.concatenate(hashes), np.searchsorted(at, offsets), at

    def _word_end(self, data: np.ndarray, end: int) -> int:
        """The first separator at or after ``end``, or the end of the data."""
        while end < len(data):
            found = self.separator[data[end : end + PIECE]]
            if found.any():
                return end + int(found.argmax())
            end += len(found)
        return end

    def _hash_piece(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        inside = ~self.separator[data]
        new_text = np.zeros(n + 1, bool)
        new_text[offsets[(offsets >= 0) & (offsets <= n)]] = True
        new_text[[0, n]] = True
        padded = np.concatenate(([False], inside, [False]))
        starts = np.flatnonzero(inside & (~padded[:n] | new_text[:n]))
        ends = np.flatnonzero(inside & (~padded[2:] | new_text[1:])) + 1
        self._grow(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.up[:n] * self.value[data], dtype=np.uint64, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts

    def _grow(self, n: int) -> None:
        if len(self.up) <= n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(max(n + 1, PIECE + 1), base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, repeats included.

    A text with fewer words counts as one run of all of them; a text without
    words has none. Returned like the words: hashes, and where each text begins.
    """
    weights = mix(np.arange(1, width + 2, dtype=np.uint64)) | np.uint64(1)
    count = np.diff(bounds)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    out = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=out[1:])
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], runs)
    length = np.repeat(np.minimum(count, width), runs)
    total = length.astype(np.uint64) * weights[width]
    for i in range(width):
        at = np.minimum(first + i, len(words) - 1)
        total += np.where(i < length, words[at], np.uint64(0)) * weights[i]
    return mix(total), out
