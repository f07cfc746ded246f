"""Split whole columns of text into words and hash them, a block of bytes at a time.

Texts are read where Arrow keeps them, as one run of UTF-8 bytes. Every word rule
used here is a set of bytes, so a block is split and hashed with a few array
operations instead of a loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Leaves letters as they are.
EXACT = np.arange(256, dtype=np.uint8)

#: Everything but space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first : _last + 1] = True


@dataclass(frozen=True)
class Words:
    """The words of texts ``first`` to ``first + n`` of a column, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``first + i``; ``start`` and
    ``end`` are byte positions within ``data``.
    """

    first: int
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text within the block."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64, at least n + 1 of each."""
    if len(_POWERS.get("up", ())) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        _POWERS["up"] = _powers(BASE, size)
        _POWERS["down"] = _powers(pow(BASE, -1, 1 << 64) & _MASK, size)
    return _POWERS["up"], _POWERS["down"]


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, byte offsets, bytes) of runs of texts of about BLOCK_BYTES; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def split(texts: pa.Array, in_word: np.ndarray, fold: np.ndarray = LOWER) -> Iterator[Words]:
    """The words of every text: longest runs of bytes in ``in_word``, hashed after ``fold``."""
    for first, offsets, data in blocks(texts):
        inside = in_word[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        opens[filled] = inside[filled]
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        closes[ends] = inside[ends]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _tables(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((fold[data] + np.uint64(1)) * up[: len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * down[start])
        yield Words(first, np.searchsorted(start, offsets), start, end, hashes, data)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``length`` consecutive words of one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = words.text_of
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    value = np.full(n, length, np.uint64)
    for i in range(length):
        value = value * np.uint64(BASE) + words.hash[i : i + n]
    return at, mix(value[at])


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs of characters that are not white space; null and empty texts have none."""
    counts = [np.diff(block.bounds) for block in split(texts, NOT_SPACE)]
    return pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]), pa.int64())
