"""Tests for binary codes and for embedding deduplication against an all-pairs baseline."""

import math

import numpy as np
import pytest

from stopclock.llm.binary_codes import BinaryCodes, rotate
from stopclock.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from tests.building import values
from tests.llm.corpus import cosines, make_embeddings, smallest_reachable


@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_cosine_estimates_are_unbiased_and_stddev_matches_error_bound(cosine):
    pair = np.array([[1, 0, 0], [cosine, math.sqrt(1 - cosine**2), 0]])
    errors = []
    for seed in range(2000):
        rotated = rotate(pair, seed)
        codes = BinaryCodes.of(rotated[:1])
        errors.append(
            (codes.estimates(rotated[1:])[0] - cosine) / codes.error_bounds(cosine, 1)
        )
    assert (np.mean(errors), np.std(errors)) == pytest.approx((0, 1), abs=0.07)


@pytest.mark.parametrize(
    "screen",
    [EmbeddingDedupConfig(), EmbeddingDedupConfig(cell_size=40, block_size=60)],
)
def test_near_duplicates_match_brute_force_with_few_recomputed_pairs(spark, screen):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(30, 48))
    clustered = centroids[rng.integers(30, size=400)] + 0.28 * rng.normal(
        size=(400, 48)
    )
    dense_cluster = centroids[0] + 0.1 * rng.normal(size=(120, 48))
    points = rng.permutation(
        np.vstack([clustered, dense_cluster, clustered[:40], clustered[:5]])
    ).astype("f4")
    labels = rng.choice(2, len(points), p=[0.8, 0.2])

    same_label = np.equal.outer(labels, labels) & ~np.eye(len(points), dtype=bool)
    adjacency = same_label & (cosines(points) >= 0.93)
    roots = smallest_reachable(adjacency)
    vectors_df = make_embeddings(
        spark, zip(range(len(points)), points, labels.tolist())
    )
    actual = values(find_near_duplicate_vectors(vectors_df, screen))
    expected = [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(roots)
    ]
    assert [row[:4] for row in actual] == expected
    assert sum(row[4] for row in actual) < 0.15 * same_label.sum()


def test_invalid_and_incomparable_rows_are_kept_as_singletons(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    rows = [
        (0, [1, 0], 1),
        (1, [5, 0.1], 1),
        (1, [5, 0.1], 1),
        (2, [1, 0], 2),
        (3, [1, 0, 0], 1),
    ]
    rows += [
        (4, [1, 0], None),
        (5, [1, 0], None),
        *((n, v, 1) for n, v in enumerate(invalid_vectors, 6)),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, [*rows, (None, [1, 0], 1)])
    )
    assert values(result_df.drop("n_recomputed")) == [
        (0, 1, 0, True),
        *[(1, 1, 0, False)] * 2,
        *((n, 0, n, True) for n in [*range(2, 18), None]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).isEmpty()
