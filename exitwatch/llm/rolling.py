"""Hashes of any span of a sequence in constant time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value's bits spread over all 64."""
    values = (values ^ values >> np.uint64(31)) * _MIX
    return values ^ values >> np.uint64(29)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Sums:
    """Weighted running sums of 64-bit values, which give the hash of every span."""

    def __init__(self, values: np.ndarray):
        weights, self.inverse = powers(1 << max(19, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * weights[:len(values)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the values from ``start`` to ``end`` (exclusive)."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]
