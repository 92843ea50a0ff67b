"""Hashes of every substring of a string in constant time each, for numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_TABLE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class SubstringHash:
    """Prefix sums of a polynomial over bytes or code points; rows of a matrix are hashed separately."""

    def __init__(self, data: np.ndarray):
        powers, _ = _upto(data.shape[-1] + 1)
        values = _TABLE[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
        terms = values * powers[:data.shape[-1]]
        self.sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
        np.cumsum(terms, axis=-1, dtype=np.uint64, out=self.sums[..., 1:])

    def of(self, start: np.ndarray, end: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to ``end``; equal substrings have equal hashes."""
        sums = self.sums
        part = sums[end] - sums[start] if row is None else sums[row, end] - sums[row, start]
        return mix(part * _upto(sums.shape[-1])[1][start])

    def without_one(self, start: int, end: int) -> np.ndarray:
        """For each place from ``start`` up to ``end``: the hash of that substring without the place."""
        at = np.arange(start, end)
        before = self.sums[at] - self.sums[start]
        after = (self.sums[end] - self.sums[at + 1]) * _upto(2)[1][1]
        return mix((before + after) * _upto(self.sums.shape[-1])[1][start])
