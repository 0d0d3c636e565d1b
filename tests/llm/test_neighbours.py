"""Tests for k-means tree nearest-neighbour search against a brute-force baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest

from stopclock.llm.kmeans_tree import KMeansTree
from stopclock.llm.neighbours import (
    TreeSearchConfig,
    cap_duplicate_vectors,
    fit_tree,
    find_nearest_neighbours,
)
from stopclock.llm.workspace import workspace
from tests.building import values
from tests.llm.corpus import cosines, make_embeddings

INVALID_VECTORS = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 0, 0]]


@pytest.mark.parametrize(("separation", "share_of_leaves"), [(0, 0.75), (3, 0.15)])
def test_recall_generalises_beyond_calibration_and_clustered_data_needs_few_leaf_visits(
    spark, separation, share_of_leaves
):
    rng = np.random.default_rng(1)
    centroids = separation * rng.normal(size=(60, 16))
    points = (
        centroids[rng.integers(60, size=3000)] + rng.normal(size=(3000, 16))
    ).astype("f4")
    vectors_df = make_embeddings(spark, enumerate(points))
    config = TreeSearchConfig(
        leaf_size=24, fit_sample=1500, calibration_queries=100, block_size=200
    )
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, config
    ).collect()

    similarities = cosines(points) - 3 * np.eye(len(points))
    ground_truth = {
        (q, vec_id)
        for q in range(0, 3000, 10)
        for vec_id in np.argsort(-similarities[q])[:5]
    }
    unit_vectors = points[:1500] / np.linalg.norm(
        points[:1500].astype(float), axis=1, keepdims=True
    )
    n_leaves = KMeansTree.fit(
        unit_vectors, config.branching, 24, seed=0
    ).children.count(range(0))
    assert (
        len(actual) == len(ground_truth)
        and actual[0].leaf_visits <= share_of_leaves * n_leaves
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.92 * len(ground_truth)
    expected_scores = [similarities[row.query_id, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-12)


def test_tree_grows_beyond_fit_sample_within_byte_budget(spark):
    points = np.random.default_rng(5).normal(size=(6000, 8)).astype("f4")
    vectors_df = make_embeddings(spark, enumerate(points)).select("vec_id", "embedding")
    config = TreeSearchConfig(branching=4, leaf_size=16, fit_sample=200, thinning=2)
    with workspace(spark) as checkpoint:
        base_tree, capped_tree, full_tree = (
            fit_tree(
                vectors_df, replace(config, subtree_bytes=max_nodes * 64), checkpoint
            )
            for max_nodes in (0, 150, 10_000)
        )
        repartitioned_tree = fit_tree(vectors_df.repartition(3), config, checkpoint)
    assert np.array_equal(repartitioned_tree.centres, full_tree.centres)
    assert 0 < len(capped_tree.centres) - len(base_tree.centres) <= 150
    leaves = full_tree.leaves_of(points)
    assert (
        np.bincount(leaves).max()
        < 70
        < 300
        < np.bincount(base_tree.leaves_of(points)).max()
    )
    visited = list(full_tree.best_bin_first(points[0]))
    assert visited[0] == leaves[0] and sorted(visited) == sorted(set(leaves))

    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, config
    )
    similarities = cosines(points)
    ground_truth = {
        (q, vec_id)
        for q in range(0, 6000, 20)
        for vec_id in np.argsort(-similarities[q])[1:6]
    }
    assert len(
        ground_truth.intersection(values(result_df, "query_id", "vec_id"))
    ) >= 0.95 * len(ground_truth)


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(2).normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10, seed=0)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves):
        visited = list(tree.best_bin_first(point))
        assert visited[0] == leaf and sorted(visited) == sorted(set(leaves))


@pytest.mark.parametrize(
    "scales", [[1] * 300, 2.0 ** np.arange(-99, 99)], ids=["equal", "scaled"]
)
def test_ties_in_multi_block_leaf_are_broken_by_smallest_id(spark, scales):
    tied_points = np.outer(scales, [0.3, 0.7, 0.1]).tolist()
    points = tied_points + np.random.default_rng(3).normal(size=(100, 3)).tolist()
    vectors_df = make_embeddings(spark, enumerate(points))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, TreeSearchConfig(block_size=50)
    )
    assert values(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_search_with_capped_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    unique_points = rng.normal(size=(12, 4)).astype("f4")
    indices = rng.permutation(
        np.repeat(np.arange(12), [100, 20, 5, 4, 3, 2, 1, 1, 1, 1, 1, 1])
    )
    vectors_df = make_embeddings(spark, enumerate(unique_points[indices]))
    similarities = cosines(unique_points)[np.ix_(indices, indices)] - 3 * np.eye(
        len(indices)
    )
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :3]
    expected = [
        (query_id, pos + 1, vec_id)
        for (query_id, pos), vec_id in np.ndenumerate(nearest)
    ]
    assert (
        values(
            find_nearest_neighbours(vectors_df, vectors_df, 3),
            "query_id",
            "rank",
            "vec_id",
        )
        == expected
    )


def test_duplicates_are_capped_before_shuffle(spark, capsys):
    capped_df = cap_duplicate_vectors(
        make_embeddings(spark, enumerate([[1, 2]] * 50)), 2
    )
    capped_df.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.partition("Exchange")[2]
    assert values(capped_df, "vec_id", "embedding") == [(n, [1, 2]) for n in range(3)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1, 0]), (1, [-1, 0]), (2, [3, 4]), (2, [3, 4]), (None, [1, 0])]
    vectors_df = make_embeddings(spark, [*rows, *enumerate(INVALID_VECTORS, 10)])
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 2, 0.6),
        (0, 2, 1, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_embeddings(spark, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df, 5).isEmpty()
