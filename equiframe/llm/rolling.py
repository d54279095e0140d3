"""Hashes of any stretch of a byte string from running sums."""

from __future__ import annotations

import numpy as np

_draw = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _draw.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class RollingHash:
    """Polynomial hashes (modulo 2^64, with a random value per byte) of stretches of one string after another."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def read(self, data: np.ndarray) -> None:
        """Take a new string of bytes."""
        if len(self.powers) <= len(data):
            for name, base in (("powers", _STEP), ("inverse", pow(_STEP, -1, 1 << 64))):
                steps = np.full(len(data) + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.powers[:len(data)])])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``begin`` to ``end`` (exclusive)."""
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin])
