"""Embedding validation and exact cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, struct

_PRODUCTS_PER_BATCH = 1 << 19


def filter_valid_vectors(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``vec_id``, the ``passthrough_columns`` and ``embedding`` for each valid vector.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros or contain a
    null or non-finite component. Valid rows are deduplicated by id, keeping the minimum row.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(struct(*passthrough_columns, "embedding")).alias("vector"))
        .select("vec_id", "vector.*")
    )


@dataclass(frozen=True)
class Vectors:
    """A batch of valid vectors with the same dimension, in double precision."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Vectors:
        """Load vectors, scaling each by a power of two, which is exact and keeps squares finite."""
        values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt((values * values).sum(axis=1)))

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair of rows.

        Unlike a matrix product, this gives exactly the same result for identical pairs.
        """
        dots = np.empty(len(rows))
        batch_size = max(1, _PRODUCTS_PER_BATCH // self.values.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            dots[batch] = (
                self.values[rows[batch]] * other.values[other_rows[batch]]
            ).sum(axis=1)
        return dots / (self.norms[rows] * other.norms[other_rows])
