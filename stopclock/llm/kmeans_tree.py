"""A hierarchical k-means tree over unit vectors (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as centres and child ranges, indexed by node ID. The root is node 0."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        branching: int,
        leaf_size: int,
        seed: int,
        max_nodes: float = math.inf,
    ) -> KMeansTree:
        """Cluster unit vectors until each leaf has at most ``leaf_size``, or only identical ones.

        The largest node is split first. At most ``max_nodes`` nodes are created below the root.
        """
        rng = np.random.default_rng(seed)
        centres = [points[0]]
        children = [range(0)]
        heap = [(-len(points), 0, points)]
        while heap and len(centres) - 1 + branching <= max_nodes:
            _, node, node_points = heapq.heappop(heap)
            if len(node_points) <= leaf_size:
                break
            child_centres, labels = _spherical_kmeans(node_points, branching, rng)
            if len(child_centres) > 1:
                children[node] = range(len(centres), len(centres) + len(child_centres))
                for i, child in enumerate(children[node]):
                    child_points = node_points[labels == i]
                    heapq.heappush(heap, (-len(child_points), child, child_points))
                centres += list(child_centres)
                children += [range(0)] * len(child_centres)
        return cls(np.array(centres), children)

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a new tree with leaves replaced by ``subtrees``, which is keyed by leaf ID."""
        centres = [self.centres]
        children = list(self.children)
        for leaf in sorted(subtrees):
            subtree, offset = subtrees[leaf], len(children) - 1
            reindexed = [
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            ]
            children[leaf] = reindexed[0]
            children += reindexed[1:]
            centres.append(subtree.centres[1:])
        return KMeansTree(np.concatenate(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (child_ids := self.children[node]):
                nearest = (points[rows] @ self.centres[child_ids].T).argmax(axis=1)
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(child_ids)
                ]
        return leaves

    def best_bin_first(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves, descending greedily and backtracking to the best unexplored branch."""
        frontier = [(0.0, 0)]
        while frontier:
            _, node = heapq.heappop(frontier)
            while child_ids := self.children[node]:
                distances = (
                    -(self.centres[child_ids.start : child_ids.stop] @ point)
                ).tolist()
                (_, node), *siblings = sorted(zip(distances, child_ids, strict=True))
                for branch in siblings:
                    heapq.heappush(frontier, branch)
            yield node

    def turns(self, point: np.ndarray, leaves: list[int]) -> np.ndarray:
        """Return the zero-based rank of each given leaf in :meth:`best_bin_first` order."""
        remaining, rank_by_leaf = set(leaves), {}
        for rank, leaf in enumerate(self.best_bin_first(point)):
            rank_by_leaf[leaf] = rank
            remaining.discard(leaf)
            if not remaining:
                break
        return np.array([rank_by_leaf[leaf] for leaf in leaves])


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cluster centres and each point's label, using k-means++ seeding."""
    centres = points[rng.integers(len(points), size=1)]
    while len(centres) < num_clusters:
        distances = 1 - (points @ centres.T).max(axis=1)
        distances[distances < 1e-12] = 0
        if not distances.any():
            break
        sampled_index = rng.choice(len(points), p=distances / distances.sum())
        centres = np.vstack([centres, points[sampled_index]])
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.eye(len(centres))[(points @ centres.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    non_empty, labels = np.unique(
        (points @ centres.T).argmax(axis=1), return_inverse=True
    )
    return centres[non_empty], labels
