"""One-bit-per-dimension quantisation of randomly rotated vectors (RaBitQ: Gao and Long, 2024).

Each code represents the nearest hypercube vertex. Its correction factor is the cosine similarity
between that vertex and the vector. The vertex's inner product with any other vector, divided by the
factor, is an unbiased estimate of the vectors' cosine similarity. The factor also bounds the error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np


@lru_cache(maxsize=8)
def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a uniformly random isometry, with the output padded to a multiple of 64 dimensions.

    Apply it as ``vectors @ matrix``.
    """
    padded_dim = 64 * math.ceil(dimension / 64)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dim, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    return (unit_vectors @ random_rotation(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


@dataclass(frozen=True)
class BinaryCodes:
    """The packed sign ``bits`` and correction ``factors`` of rotated unit vectors."""

    bits: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> BinaryCodes:
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return cls(np.packbits(rotated > 0, axis=1), factors)

    @property
    def dimension(self) -> int:
        return 8 * self.bits.shape[1]

    def estimates(self, rotated: np.ndarray) -> np.ndarray:
        """Estimate cosine similarity between codes (rows) and rotated unit vectors (columns)."""
        signs = 2 * np.unpackbits(self.bits, axis=1).astype(np.float32) - 1
        return signs / (math.sqrt(self.dimension) * self.factors[:, None]) @ rotated.T

    def error_bounds(self, cosine: float, num_std: float) -> np.ndarray:
        """Return ``num_std`` standard deviations of each estimate, given the true ``cosine``."""
        error_scale = np.sqrt(np.maximum(1 - self.factors**2, 0)) / self.factors
        return num_std * error_scale * math.sqrt((1 - cosine**2) / (self.dimension - 1))
