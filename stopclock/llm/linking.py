"""Find connected members of candidate groups without materialising every pair.

Each group is split into blocks of bounded weight, with its pivot replicated to every block. A task
links the members of one block and skips pairs that are already connected, so a group of
near-duplicates costs one comparison per member regardless of its size. Only members that are not
connected to the pivot within their own block are then compared against the other blocks.
Connectivity is fully preserved.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)

from stopclock.llm.batches import Columns, map_groups
from stopclock.llm.columns import aggregate_by_key, hash_bucket
from stopclock.llm.workspace import Store

# Takes a tile's payloads and returns a function that tests one member against a set of candidates.
type Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int,
    store: Store,
) -> DataFrame:
    """Return links (``node``, ``root``) with the same components as all within-group matches.

    ``members`` has ``pivot``, ``node`` and ``weight`` columns. Each group is keyed by its pivot,
    which is its smallest node and also a member. ``payloads`` has one ``payload`` per ``node``.
    """

    def link_tiles(assignments: DataFrame) -> DataFrame:
        with_payloads = payloads.join(assignments.hint("shuffle_hash"), "node")
        link_fn = partial(_link_tile, matcher)
        return map_groups(
            with_payloads,
            ["pivot", "tile"],
            link_fn,
            "pivot long, node long, root long",
        )

    # Cap the block count at the number of non-pivot members; extra blocks would only hold the pivot.
    num_blocks = least(
        ceil(F.sum("weight") / block_weight), greatest(count("*") - 1, lit(1))
    )
    with_block_counts = store(
        members.join(aggregate_by_key(members, "pivot", blocks=num_blocks), "pivot")
    )
    links = store(link_tiles(_assign_block_tiles(with_block_counts)))

    multi_block_members = with_block_counts.filter("blocks > 1 AND node != pivot")
    if not multi_block_members.isEmpty():
        pivot_links = links.filter("root = pivot")
        multi_block_members = store(
            multi_block_members.join(pivot_links, ["pivot", "node"], "left")
        )
        query_block_counts = aggregate_by_key(
            multi_block_members.filter("root IS NULL"), "pivot", loose_blocks=num_blocks
        )
        links = links.unionByName(
            link_tiles(
                _assign_cross_block_tiles(
                    multi_block_members.join(query_block_counts, "pivot")
                )
            )
        )
    return links.select("node", "root")


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_tiles(
    members: DataFrame, tiles: Column, **roles: Column | bool
) -> DataFrame:
    flags = (lit(value).alias(name) for name, value in roles.items())
    return members.select("pivot", "node", explode(tiles).alias("tile"), *flags)


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one block and replicate the pivot to every block."""
    member_block = array(hash_bucket("node", col("blocks")))
    tiles = when(col("node") == col("pivot"), _index_range("blocks")).otherwise(
        member_block
    )
    return _assign_tiles(members, tiles, asks=True, answers=True, attached=False)


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members not connected to the pivot with each block of all members."""
    num_blocks = col("blocks")
    is_attached = col("root").isNotNull()
    row = hash_bucket("node", col("loose_blocks"))
    column = hash_bucket("node", num_blocks)
    row_tiles = transform(_index_range("blocks"), lambda i: row * num_blocks + i)
    column_tiles = transform(
        _index_range("loose_blocks"), lambda i: i * num_blocks + column
    )
    queries = _assign_tiles(
        members.filter(~is_attached),
        row_tiles,
        asks=True,
        answers=False,
        attached=False,
    )
    candidates = _assign_tiles(
        members, column_tiles, asks=False, answers=True, attached=is_attached
    )
    return queries.unionByName(candidates)


def _link_tile(matcher: Matcher, tile: pa.RecordBatch) -> Columns:
    """Compare each query member with later candidates in other components, merging on a match."""
    tile = tile.sort_by([("attached", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    match_fn = matcher(tile["payload"])
    is_query, is_candidate = (np.array(tile[name]) for name in ("asks", "answers"))
    roots = np.arange(len(nodes))
    for query in np.flatnonzero(is_query):
        tail = slice(query + 1, None)
        candidates = (
            query
            + 1
            + np.flatnonzero(is_candidate[tail] & (roots[tail] != roots[query]))
        )
        if len(candidates) and len(matches := candidates[match_fn(query, candidates)]):
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[matches]] = merge_mask[roots[query]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    non_root = nodes != nodes[roots]
    pivots = tile["pivot"].to_numpy()
    return {
        "pivot": pivots[non_root],
        "node": nodes[non_root],
        "root": nodes[roots[non_root]],
    }
