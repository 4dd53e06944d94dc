"""Vectorised word and word-window hashes over a batch of texts.

A word is a maximal run of characters other than the space and the five control characters from tab to
carriage return. All texts of a batch are hashed in one pass of numpy operations: a word's hash comes from
prefix sums over the bytes, a window's hash from prefix sums over the word hashes, so the cost per window does
not depend on the window's length.
"""

from __future__ import annotations

import functools

import numpy as np

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
CHECK_BASE = np.uint64(0xA0761D6478BD642F)


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


@functools.lru_cache(maxsize=12)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64; sizes are rounded up so that batches share the tables."""
    return _powers(int(base), 1 << max(10, int(n).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of one batch of texts.

    ``first[k] : first[k + 1]`` are the positions of text ``k``'s words; ``start`` and ``end`` are their byte
    offsets in ``data``. A null text has no words.
    """

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = b"\n".join(parts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edge = np.concatenate(([0], edge))
        self.start, self.end = edge[0::2], edge[1::2]
        ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) if parts else np.zeros(0, np.int64)
        self.first = np.concatenate(([0], np.searchsorted(self.start, ends)))
        self._raw = raw

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        n = len(self._raw)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self._raw.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, n), out=sums[1:])
        out = (sums[self.end] - sums[self.start]) * powers(_inverse(BYTE_BASE), n)[self.start]
        return mix(out + (self.end - self.start).astype(np.uint64))


def window_hashes(words: np.ndarray, length: int, base: np.uint64 = WORD_BASE) -> np.ndarray:
    """The hash of every run of ``length`` consecutive entries of ``words`` (none if there are fewer)."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers(base, n), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(_inverse(base), n)[: n - length + 1])
