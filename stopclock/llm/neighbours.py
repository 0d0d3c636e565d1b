"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample. Tasks fit subtrees under its oversized leaves, so
tree depth grows with the table, and every vector is then assigned to a leaf. Brute-force results
for a sample of queries calibrate how many leaves each query must probe to reach the target recall.
Queries are then shuffled to the vector blocks that contain those leaves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    size,
    struct,
)

from stopclock.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    lengths_to_offsets,
)
from stopclock.llm.columns import bounded_sample, aggregate_by_key, hash_bucket, hash128
from stopclock.llm.kmeans_tree import KMeansTree
from stopclock.llm.vectors import Vectors, filter_valid_vectors
from stopclock.llm.workspace import Store, materialise_result, workspace
from stopclock.runtime.session import create_empty_df

RESULT_SCHEMA = {
    "query_id": "long",
    "rank": "int",
    "vec_id": "long",
    "score": "double",
    "leaf_visits": "int",
    "calibrated_recall": "double",
}

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256
# Well above the floating-point error between a matrix product and the exact cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for building and searching the k-means tree.

    The top of the tree is fitted on at most ``fit_sample`` vectors, with ``leaf_size`` per leaf.
    Subtrees are fitted on one in ``thinning`` vectors, up to about ``fit_sample`` each. Leaves thus
    stay below about ``leaf_size * thinning`` vectors until the subtree centroids reach
    ``subtree_bytes``. Beyond that, leaves grow larger; no vectors are dropped.

    Recall is measured on at most ``calibration_queries`` queries and must clear ``target_recall``
    by two standard errors. Each task holds about ``block_size`` vectors and as many queries.
    """

    target_recall: float = 0.95
    branching: int = 8
    leaf_size: int = 128
    fit_sample: int = 32_768
    thinning: int = 8
    subtree_bytes: int = 64 << 20
    calibration_queries: int = 512
    block_size: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class _Index:
    """A tree whose leaves are concatenated and split into blocks. ``starts`` holds leaf offsets."""

    tree: KMeansTree
    starts: list[int]
    block_size: int

    def visited_blocks(
        self, query: np.ndarray, n_probes: int, k: int
    ) -> dict[int, list[int]]:
        """Return ``n_probes`` leaves grouped by block, or more if needed to exceed ``k`` rows."""
        leaves_by_block, n_rows = defaultdict(list), 0
        for n_visited, leaf in enumerate(self.tree.best_bin_first(query), 1):
            start, end = self.starts[leaf : leaf + 2]
            for block in range(
                start // self.block_size, (end - 1) // self.block_size + 1
            ):
                leaves_by_block[block].append(leaf)
            n_rows += end - start
            if n_visited >= n_probes and n_rows > k:
                break
        return leaves_by_block


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, or all vectors if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. ``rank``
    starts at 1, ties go to the smaller ``vec_id``, and ``score`` is the exact cosine similarity.
    The last two columns of :data:`RESULT_SCHEMA` report the calibration results.

    Rows are filtered with :func:`~stopclock.llm.vectors.filter_valid_vectors`, then restricted to
    the most common dimension after :func:`cap_duplicate_vectors`. Other columns are ignored, and
    empty input returns no rows.
    """
    spark = vectors.sparkSession
    with workspace(spark) as store:
        vectors = store(cap_duplicate_vectors(filter_valid_vectors(vectors), k))
        dim_counts = vectors.groupBy(size("embedding").alias("size")).count()
        most_common = dim_counts.orderBy(desc("count"), "size").first()
        has_common_dim = size("embedding") == (
            most_common["size"] if most_common else 0
        )
        queries = store(filter_valid_vectors(queries).filter(has_common_dim))
        if queries.isEmpty():
            return create_empty_df(spark, RESULT_SCHEMA)

        index, indexed_vectors = _build_index(
            vectors.filter(has_common_dim), search, store
        )
        n_probes, recall = _calibrate_leaf_visits(
            index.tree, indexed_vectors, queries, k, search
        )
        probes = store(_build_probes(queries, index, n_probes, k))
        top_k = _global_top_k(
            _scan_blocks(indexed_vectors, probes, k, search.block_size), k
        )
        calibration_cols = {
            "leaf_visits": lit(n_probes),
            "calibrated_recall": lit(recall),
        }
        return materialise_result(
            top_k.withColumns(calibration_cols).select(*RESULT_SCHEMA)
        )


def cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids in each group of identical vectors.

    Search results are unaffected: identical vectors tie for every query, ties go to the smaller id,
    and at most one id is the query's own. Each task prunes its duplicates before the shuffle, so a
    large group is never gathered in one task.
    """
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = vectors.withColumn("digest", hash128("embedding")).withColumn(
        "place", row_number
    )
    return ranked.filter(col("place") <= k + 1).select("vec_id", "embedding")


def _collect_sample(rows: DataFrame, limit: int, seed: int) -> pa.RecordBatch:
    return (
        bounded_sample(rows, "vec_id", limit, seed)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def _assign_leaves(vectors: DataFrame, tree: KMeansTree) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> Columns:
        leaves = tree.leaves_of(Vectors.of(batch["embedding"]).directions())
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "leaf": leaves,
        }

    embedding_type = dict(vectors.dtypes)["embedding"]
    return map_batches(
        vectors, assign_batch, f"vec_id long, embedding {embedding_type}, leaf int"
    )


def fit_tree(vectors: DataFrame, search: TreeSearchConfig, store: Store) -> KMeansTree:
    """Fit the tree on valid vectors of equal dimension, independent of order and partitioning."""
    sample = Vectors.of(
        _collect_sample(vectors, search.fit_sample, search.seed)["embedding"]
    )
    top_tree = KMeansTree.fit(
        sample.directions(), search.branching, search.leaf_size, search.seed
    )

    def salted_bucket(salt: int, n_buckets: Column | int) -> Column:
        return hash_bucket(struct(lit(search.seed), lit(salt), "vec_id"), n_buckets)

    subsample = store(
        _assign_leaves(vectors.filter(salted_bucket(1, search.thinning) == 0), top_tree)
    )
    oversized = aggregate_by_key(subsample, "leaf", size=count("*")).filter(
        col("size") > search.leaf_size
    )
    examples = subsample.join(oversized, "leaf").filter(
        salted_bucket(2, col("size")) < search.fit_sample
    )
    room_per_row = (
        search.subtree_bytes / top_tree.centres[0].nbytes / max(subsample.count(), 1)
    )
    fit = partial(_fit_subtree, search, room_per_row)
    schema = "leaf int, centres binary, children array<array<int>>"
    subtrees = {
        leaf: KMeansTree(
            np.frombuffer(centres).reshape(len(bounds), -1),
            list(starmap(range, bounds)),
        )
        for leaf, centres, bounds in map_groups(
            examples, ["leaf"], fit, schema
        ).collect()
    }
    return top_tree.grafted(subtrees)


def _fit_subtree(
    search: TreeSearchConfig, room_per_row: float, examples: pa.RecordBatch
) -> Columns:
    points = Vectors.of(examples.sort_by("vec_id")["embedding"]).directions()
    node_budget = room_per_row * examples["size"][0].as_py()
    tree = KMeansTree.fit(
        points, search.branching, search.leaf_size, search.seed, node_budget
    )
    bounds = [[child_range.start, child_range.stop] for child_range in tree.children]
    return {
        "leaf": examples["leaf"][:1],
        "centres": [tree.centres.tobytes()],
        "children": [bounds],
    }


def _build_index(
    vectors: DataFrame, search: TreeSearchConfig, store: Store
) -> tuple[_Index, DataFrame]:
    """Return the index and the vectors with ``leaf`` and ``block``. Large leaves span blocks."""
    tree = fit_tree(vectors, search, store)
    assigned = store(_assign_leaves(vectors, tree))

    # Safe to collect and broadcast: fit_sample and subtree_bytes bound the number of leaves.
    leaf_counts = dict(assigned.groupBy("leaf").count().collect())
    sizes = np.array([leaf_counts.get(node, 0) for node in range(len(tree.children))])
    starts = lengths_to_offsets(sizes)
    leaf_ranges = pa.table(
        {"leaf": np.arange(len(sizes)), "start": starts[:-1], "size": sizes}
    )
    joined = assigned.join(
        broadcast(vectors.sparkSession.createDataFrame(leaf_ranges)), "leaf"
    )
    block = floor(
        (col("start") + hash_bucket("vec_id", col("size"))) / search.block_size
    )
    index = _Index(tree, starts.tolist(), search.block_size)
    return index, joined.select(*assigned.columns, block.alias("block"))


def _calibrate_leaf_visits(
    tree: KMeansTree,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: TreeSearchConfig,
) -> tuple[int, float]:
    """Return the number of leaves to probe and the resulting recall on the sampled queries."""
    sample = _collect_sample(queries, search.calibration_queries, search.seed + 1)
    exact = _global_top_k(
        map_batches(vectors, partial(_find_matches, k, sample), _MATCH_SCHEMA), k
    )
    true_leaves = dict(exact.groupBy("query_id").agg(collect_list("leaf")).collect())

    unit_vectors = Vectors.of(sample["embedding"]).directions()
    query_pairs = zip(sample["vec_id"].to_pylist(), unit_vectors, strict=True)
    leaf_ranks = [
        tree.turns(vec, true_leaves[qid])
        for qid, vec in query_pairs
        if qid in true_leaves
    ]

    n_probes = 1
    while True:
        recalls = np.array([(ranks < n_probes).mean() for ranks in leaf_ranks] or [1.0])
        margin = 2 * recalls.std() / math.sqrt(len(recalls))
        if recalls.mean() - margin >= min(search.target_recall, 1):
            return n_probes, float(recalls.mean())
        n_probes = math.ceil(n_probes * 1.1)


def _build_probes(
    queries: DataFrame, index: _Index, n_probes: int, k: int
) -> DataFrame:
    """Return one row per query and block, with the ``leaves`` to probe in that block."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            routes = (
                (row, block, leaves)
                for row, query in enumerate(Vectors.of(batch["embedding"]).directions())
                for block, leaves in index.visited_blocks(query, n_probes, k).items()
            )
            for chunk in batched(routes, index.block_size):
                rows, blocks, leaves = map(list, zip(*chunk, strict=True))
                query_cols = {
                    name: batch[name].take(rows) for name in ("vec_id", "embedding")
                }
                yield {**query_cols, "block": blocks, "leaves": leaves}

    embedding_type = dict(queries.dtypes)["embedding"]
    schema = f"vec_id long, embedding {embedding_type}, block long, leaves array<int>"
    return map_partitions(queries, route_queries, schema)


def _scan_blocks(
    vectors: DataFrame, probes: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Find the top matches per block. Hot blocks are replicated and salted by ``lane``."""
    salt_counts = aggregate_by_key(probes, "block", lanes=ceil(count("*") / block_size))
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    replicated = vectors.join(salt_counts, "block").withColumn("lane", all_salts)
    salted_probes = probes.join(salt_counts, "block").withColumn(
        "lane", hash_bucket("vec_id", col("lanes"))
    )
    combined = replicated.unionByName(salted_probes, allowMissingColumns=True)
    return map_groups(
        combined, ["block", "lane"], partial(_scan_block, k), _MATCH_SCHEMA
    )


def _scan_block(k: int, together: pa.RecordBatch) -> Columns:
    rows = together.filter(together["leaf"].is_valid())
    queries = together.filter(together["leaf"].is_null())
    probed = queries["leaves"].flatten().to_numpy()
    query_indices = pc.list_parent_indices(queries["leaves"]).to_numpy()
    leaves = rows["leaf"].to_numpy()
    matches = [
        _find_matches(
            k, queries.take(query_indices[probed == leaf]), rows.filter(leaves == leaf)
        )
        for leaf in np.intersect1d(leaves, probed)
    ]
    return _local_top_k(k, matches)


def _find_matches(k: int, queries: pa.RecordBatch, rows: pa.RecordBatch) -> Columns:
    """Find each query's ``k`` nearest rows: shortlist by matrix product, then rescore exactly."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vecs = Vectors.of(queries["embedding"])
    row_vecs = Vectors.of(rows["embedding"])
    leaves = rows["leaf"].to_numpy()
    unit_vecs = row_vecs.directions().T
    limit = min(k, len(row_ids))
    matches = []
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = query_vecs[chunk].directions() @ unit_vecs
        approx_scores[query_ids[chunk, None] == row_ids] = -np.inf
        cutoff = (
            np.partition(approx_scores, -limit, axis=1)[:, [-limit]]
            - _ROUNDING_TOLERANCE
        )
        query_indices, row_indices = np.nonzero(approx_scores > cutoff)
        candidates = {
            "query_id": query_ids[chunk][query_indices],
            "vec_id": row_ids[row_indices],
            "leaf": leaves[row_indices],
            "score": query_vecs[chunk].cosines(query_indices, row_vecs, row_indices),
        }
        matches.append(_local_top_k(k, [candidates]))
    return _local_top_k(k, matches)


def _local_top_k(k: int, chunks: list[Columns]) -> Columns:
    names = ("query_id", "vec_id", "leaf", "score")
    if not chunks:
        return {name: [] for name in names}
    matches = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in names
    }
    order = np.lexsort((matches["vec_id"], -matches["score"], matches["query_id"]))
    query_ids = matches["query_id"][order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
    ]
    return {name: values[top_indices] for name, values in matches.items()}


def _global_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        col("rank") <= k
    )
