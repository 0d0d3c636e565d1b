"""Find near-duplicate embeddings with a binary-code prefilter and exact cosine verification.

Identical vectors are collapsed into one node, stored with its binary code and correction factor
(see :mod:`stopclock.llm.binary_codes`). Random-hyperplane LSH assigns each label's vectors to
buckets (``cell``) in several hash tables (``division``), so the cost grows only slightly faster
than the label size. Within a bucket, the exact cosine is computed only for pairs whose estimate
could reach the threshold within its confidence bound. Tasks emit counts and spanning links instead
of every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
)

from stopclock.llm.batches import Columns, binary_column, map_groups, map_partitions
from stopclock.llm.binary_codes import BinaryCodes, rotate
from stopclock.llm.columns import aggregate_by_key, hash_bucket, hash128
from stopclock.llm.components import connected_components, find_local_roots
from stopclock.llm.vectors import Vectors, filter_valid_vectors
from stopclock.llm.workspace import materialise_result, workspace

# Upper bound on the rounding error of the single-precision cosine estimates.
_ROUNDING_TOLERANCE = 1e-4
_CELL_KEY = ["scope", "division", "cell"]


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Deduplication settings. Vectors are linked only if their cosine is at least ``threshold``.

    A pair exactly at the threshold shares no LSH bucket with probability at most ``cell_miss``, and
    fails the prefilter only if it is underestimated by ``deviations`` standard deviations. False
    negatives are far rarer for more similar pairs. The target bucket size is ``cell_size``. Buckets
    larger than ``block_size`` are split into blocks, and each task compares one pair of blocks.
    """

    threshold: float = 0.93
    deviations: float = 5.0
    cell_miss: float = 1e-6
    cell_size: int = 1024
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def divisions(self, num_planes: int) -> int:
        """Return the number of hash tables needed when each uses ``num_planes`` hyperplanes."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return math.ceil(
            math.log(self.cell_miss) / math.log(max(miss_prob, self.cell_miss))
        )

    def cells(
        self, unit_vectors: np.ndarray, num_planes: int, num_tables: int
    ) -> np.ndarray:
        """Return the bucket of each vector (rows) in the first ``num_tables`` tables (columns)."""
        shape = (num_tables * num_planes, unit_vectors.shape[1])
        sign_bits = (
            unit_vectors @ np.random.default_rng([self.seed, 1]).normal(size=shape).T
            > 0
        )
        return sign_bits.reshape(len(unit_vectors), num_tables, num_planes) @ (
            1 << np.arange(num_planes)
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shapes = np.column_stack(
                [pc.list_value_length(batch["embedding"]), batch["planes"]]
            )
            for shape in np.unique(shapes, axis=0):
                group, num_planes = batch.filter((shapes == shape).all(axis=1)), int(
                    shape[1]
                )
                unit_vectors = Vectors.of(group["embedding"]).directions()
                codes = BinaryCodes.of(rotate(unit_vectors, self.seed))
                offsets = np.arange(len(group) + 1) * codes.bits.shape[1]
                yield {
                    **{name: group[name] for name in group.column_names},
                    "code": binary_column(codes.bits, offsets),
                    "factor": codes.factors,
                    "cells": list(
                        self.cells(unit_vectors, num_planes, self.divisions(num_planes))
                    ),
                }

    def compare(self, tile: pa.RecordBatch) -> Columns:
        """Compare a tile's two blocks, or one with itself, and return link counts and roots."""
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = Vectors.of(tile["embedding"])
        left, right = self._first_meetings(
            tile, vectors, *self._shortlist(tile, vectors)
        )
        comparison_counts = np.bincount(np.append(left, right), minlength=len(nodes))
        is_match = vectors.cosines(left, vectors, right) >= self.threshold
        left, right = left[is_match], right[is_match]
        link_counts = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(nodes)
        )
        roots = find_local_roots(len(nodes), left, right)
        was_compared = comparison_counts > 0
        return {
            "node": nodes[was_compared],
            "root": nodes[roots[was_compared]],
            "links": link_counts[was_compared].astype(np.int64),
            "recomputed": comparison_counts[was_compared],
        }

    def _shortlist(
        self, tile: pa.RecordBatch, vectors: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose estimated cosine could reach the threshold."""
        blocks = tile["block"].to_numpy()
        low = tile["low"][0]
        high = tile["high"][0]
        code_indices, query_indices = (
            np.flatnonzero(blocks == block.as_py()) for block in (low, high)
        )
        bits = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        codes = BinaryCodes(bits[code_indices], tile["factor"].to_numpy()[code_indices])
        cutoffs = (
            self.threshold
            - codes.error_bounds(self.threshold, self.deviations)
            - _ROUNDING_TOLERANCE
        )
        estimates = codes.estimates(
            rotate(vectors[query_indices].directions(), self.seed)
        )
        rows, columns = np.nonzero(estimates >= cutoffs[:, None])
        left = code_indices[rows]
        right = query_indices[columns]
        return (
            (left[left < right], right[left < right]) if low == high else (left, right)
        )

    def _first_meetings(
        self,
        tile: pa.RecordBatch,
        vectors: Vectors,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs that collide in an earlier hash table, so each pair is counted once."""
        num_planes = tile["planes"][0].as_py()
        num_prior_tables = tile["division"][0].as_py()
        if len(left):
            for buckets in self.cells(
                vectors.directions(), num_planes, num_prior_tables
            ).T:
                no_collision = buckets[left] != buckets[right]
                left = left[no_collision]
                right = right[no_collision]
        return left, right


def find_near_duplicate_vectors(
    vectors: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Cluster near-duplicate vectors and return one row per input row.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label`` columns. In the output,
    ``n_links`` counts the other directly linked vectors, ``component_id`` is the smallest
    ``vec_id`` in the connected component, and ``kept`` flags that vector. ``n_recomputed`` counts
    the distinct candidate vectors that passed the prefilter and required an exact cosine.

    Only vectors with the same label and dimension are compared. Rows with a null label, and those
    excluded by :func:`~stopclock.llm.vectors.filter_valid_vectors`, have no links and are kept.
    Rows with the same ID get the same result. Extra columns are ignored, and empty input returns
    no rows.
    """
    with workspace(vectors.sparkSession) as store:
        valid_vectors = filter_valid_vectors(
            vectors.filter(col("label").isNotNull()), "label"
        )
        valid_vectors = store(
            valid_vectors.withColumn("digest", hash128("label", "embedding"))
        )
        nodes = store(_encode_nodes(valid_vectors, config))
        schema = "node long, root long, links long, recomputed long"
        tiles = _assign_block_pairs(nodes, config.block_size)
        tile_results = store(
            map_groups(tiles, [*_CELL_KEY, "low", "high"], config.compare, schema)
        )

        roots = connected_components(tile_results.select("node", "root"), store)
        totals = (
            tile_results.groupBy("node")
            .sum("links", "recomputed")
            .toDF("node", "links", "recomputed")
        )
        node_results = (
            nodes.join(totals, "node", "left")
            .join(roots, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(root, node) AS root",
                "recomputed",
            )
        )
        vector_results = valid_vectors.select("vec_id", "digest").join(
            node_results, "digest"
        )
        rows = vectors.select(col("vec_id").cast("long")).join(
            vector_results, "vec_id", "left"
        )
        return materialise_result(
            rows.selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(root, vec_id) AS component_id",
                "coalesce(root = vec_id, true) AS kept",
                "coalesce(recomputed, 0) AS n_recomputed",
            )
        )


def _encode_nodes(valid_vectors: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Deduplicate vectors and add codes and buckets. ``scope`` identifies a label and dimension."""
    nodes = valid_vectors.groupBy(
        "digest", "label", size("embedding").alias("dimension")
    ).agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    num_planes = ceil(log2(greatest(count("*") / config.cell_size, lit(1.0))))
    scopes = aggregate_by_key(
        nodes, "label", "dimension", scope=F.min("node"), planes=num_planes
    )
    scoped_nodes = nodes.join(scopes, ["label", "dimension"]).drop("label", "dimension")
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in scoped_nodes.dtypes)
    schema = f"{input_schema}, code binary, factor float, cells array<long>"
    return map_partitions(scoped_nodes, config.encode, schema)


def _assign_block_pairs(nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node per block in each of its buckets, keyed by block pair ``(low, high)``."""
    entries = nodes.select(
        "node", "scope", posexplode("cells").alias("division", "cell")
    )
    block_counts = aggregate_by_key(
        entries, *_CELL_KEY, blocks=ceil(count("*") / block_size)
    )
    assignments = (
        entries.join(block_counts, _CELL_KEY)
        .withColumn("block", hash_bucket("node", col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    payloads = nodes.select("node", "copies", "planes", "embedding", "code", "factor")
    return assignments.drop("blocks", "other").join(payloads, "node")
