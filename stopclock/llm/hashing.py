"""Vectorised integer bijections for hashing and permutation."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``key``, with no lookup table.

    A Feistel network permutes integers of an even bit width. Out-of-range results are permuted
    again until they are below ``size`` (cycle-walking), which takes under four passes on average.
    """

    size: int
    key: str
    layers: int = 8

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys()[::-1])

    def _layer_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * self.layers), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
