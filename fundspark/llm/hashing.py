"""Vectorised 64-bit hashing of words and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

from fundspark.llm.common import remember_alone

REMEMBERED = 500_000
BASE = 0x2545F4914F6CDD1D
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """Remembers the hash of each word; words are bytes."""

    def __missing__(self, word: bytes) -> int:
        if not self:
            remember_alone("word hashes", self.clear)
        elif len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, split at ASCII white space."""
    words = (text or "").encode().split()
    return np.fromiter(map(_words.__getitem__, words), dtype=np.uint64, count=len(words))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """One hash for each span of ``values``: a polynomial in an odd ``base`` modulo 2^64, then mixed.

    A prefix sum of terms value × base^position holds every span as a difference, scaled back by the inverse base.
    """
    n = len(values)
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, n), out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), n + 1)[starts])


def window_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """One hash for each run of ``width`` values."""
    starts = np.arange(max(0, len(values) - width + 1))
    return span_hashes(values, starts, starts + width, base)


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = 1 << max(12, n.bit_length())
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table)
    return table[:n]
