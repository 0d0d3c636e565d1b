"""Tests for connected components and linking within candidate groups."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stopclock.llm.components import connected_components, find_local_roots
from stopclock.llm.linking import find_spanning_links
from stopclock.llm.workspace import workspace
from tests.building import table, values
from tests.llm.corpus import smallest_reachable

EDGE_SCHEMA = {"one": "bigint", "other": "bigint"}


def brute_force_roots(num_nodes, edges):
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    return smallest_reachable(adjacency)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_roots_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(20, left, right).tolist() == brute_force_roots(20, edges)


def test_finds_smallest_roots_for_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (99, 70),
    ]
    with workspace(spark) as store:
        components_df = connected_components(
            table(spark, EDGE_SCHEMA, [*edges, (None, 3)]), store
        )
        expected = [
            (node, root) for node, root in enumerate(brute_force_roots(100, edges))
        ]
        assert values(components_df) == [
            (node, root) for node, root in expected if node != root
        ]
        assert connected_components(table(spark, EDGE_SCHEMA, []), store).isEmpty()


def test_multi_block_group_preserves_connectivity_without_emitting_all_pairs(spark):
    """Members match if their numbers differ by at most one. The pivot is in one of two cliques."""
    numbers = [0] * 40 + [50] * 20 + list(range(1, 9)) + list(range(20, 40, 3)) + [21]

    def make_matcher(payloads):
        payload_array = np.array(payloads)
        return (
            lambda index, candidates: abs(
                payload_array[candidates] - payload_array[index]
            )
            <= 1
        )

    payloads_df = table(
        spark, {"node": "bigint", "payload": "int"}, list(enumerate(numbers))
    )
    members_df = payloads_df.selectExpr("0L AS pivot", "node", "1 AS weight")
    with workspace(spark) as store:
        edges = values(
            find_spanning_links(members_df, payloads_df, make_matcher, 10, store)
        )
    adjacency = abs(np.subtract.outer(numbers, numbers)) <= 1
    assert brute_force_roots(len(numbers), edges) == smallest_reachable(adjacency)
    assert len(edges) < adjacency.sum() / 8
