"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature of each document's word shingles using universal hash functions.
   Documents with identical shingle sets are deduplicated into one node.
2. Select nodes that match on an entire LSH band as candidates.
3. Cluster candidates whose signatures match in enough positions.
4. Verify edges within each cluster on the full shingle sets. The connected components of the
   verified edges are the duplicate groups.

Steps 3 and 4 emit spanning edges instead of all pairs (see :mod:`stopclock.llm.linking`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from stopclock.llm.batches import Columns, map_texts, lengths_to_offsets, split_words
from stopclock.llm.columns import document_key, aggregate_by_key, sanitize_utf8
from stopclock.llm.components import connected_components
from stopclock.llm.hashing import mix64
from stopclock.llm.linking import find_spanning_links
from stopclock.llm.workspace import Store, materialise_result, workspace

# Shingles hashed per chunk, sized to keep the intermediate products in the CPU cache.
_CHUNK_SIZE = 512
# When sizing blocks, a document with this many shingles counts as two short documents.
_SHINGLES_PER_WEIGHT_UNIT = 512


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than
    ``shingle_words`` words yields one shingle of all its words. With the defaults, the false
    negative rate is 4 in a million at the threshold, and below one in 10^12 at a similarity of 0.9.
    Each task compares at most about ``block_size`` documents against as many others.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    signature_miss: float = 1e-6
    block_size: int = 2048
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words, offsets = split_words(pc.ascii_lower(texts))
        vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        hashes = hashes[words.indices.to_numpy()]
        width = self.shingle_words
        shingles = _hash_ngrams(hashes, width)
        return [
            (
                _distinct(shingles[start : end - width + 1])
                if end - start >= width
                else _hash_ngrams(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(offsets.tolist())
        ]

    @cached_property
    def _coefficients(self) -> np.ndarray:
        shape = (2, self.bands * self.band_rows, 1)
        return np.random.default_rng(self.seed).integers(0, 1 << 64, shape, np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return 16 bits of the minimum under each multiply-add-shift hash of 32-bit keys."""
        multipliers, increments = self._coefficients
        keys = shingles >> 32
        minima = np.full(len(multipliers), (1 << 64) - 1, np.uint64)
        for start in range(0, len(keys), _CHUNK_SIZE):
            values = multipliers * keys[start : start + _CHUNK_SIZE]
            values += increments
            np.minimum(minima, values.min(axis=1), out=minima)
        return (minima >> 32).astype("<u2")

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions required of a candidate pair.

        True near-duplicates match in fewer positions with a probability below ``signature_miss``.
        """
        n, p = self.bands * self.band_rows, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > self.signature_miss
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        sets = self.shingle_sets(batch["text"])
        return {
            "key": batch["key"],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "n_shingles": [len(shingles) for shingles in sets],
            "signature": [self.signature(shingles).tobytes() for shingles in sets],
        }

    def signature_matcher(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        minima = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            len(signatures), -1
        )
        min_matches = self.least_agreement
        return (
            lambda row, others: (minima[others] == minima[row]).sum(axis=1)
            >= min_matches
        )

    def set_matcher(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        hashed_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in hashed_sets])
        codes, uniques = pd.factorize(np.concatenate(hashed_sets))
        sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        mask = np.zeros(len(uniques), bool)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def meets_threshold(row: int, others: np.ndarray) -> np.ndarray:
            mask[sets[row]] = True
            hits = mask[np.concatenate([sets[other] for other in others.tolist()])]
            mask[sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            return denominator * overlap >= numerator * (
                sizes[row] + sizes[others] - overlap
            )

        return meets_threshold


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, width):
        ngram_hashes = mix64(ngram_hashes) + hashes[offset : offset + count]
    return ngram_hashes


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that
    document. Null and blank texts have no shingles and match nothing; long texts are not truncated.
    Duplicate rows get the same result. Null ids are included, but ``component_id`` is null only if
    the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, minhash).select(
        "key.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`."""
    leaders = (
        _assign_duplicate_groups(docs, minhash)
        .where("key = leader")
        .select("key")
        .distinct()
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        rows.dropDuplicates(["key"])
        .join(leaders.hint("shuffle_hash"), "key")
        .select("row.*")
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and ``leader`` (its group's canonical key)."""
    texts = docs.select(document_key().alias("key"), sanitize_utf8("text"))
    schema = (
        "key struct<doc_id: long, text_hash: long>, "
        "digest binary, n_shingles long, signature binary"
    )
    with workspace(docs.sparkSession) as store:
        sketches = store(map_texts(texts, "text", minhash.sketch, schema))
        nodes = store(_deduplicate_shingle_sets(sketches))
        candidate_edges = find_spanning_links(
            store(_band_candidates(nodes, minhash)),
            nodes.select("node", col("signature").alias("payload")),
            minhash.signature_matcher,
            minhash.block_size,
            store,
        )
        clusters = connected_components(candidate_edges, store)
        roots = connected_components(
            _verify_candidates(clusters, nodes, texts, minhash, store), store
        )

        members = nodes.select("node", "digest", "first").join(
            _with_root_self_links(roots), "node"
        )
        leaders = aggregate_by_key(members, "root", leader=F.min("first")["key"])
        member_leaders = members.join(leaders, "root").select("digest", "leader")
        digest_leaders = nodes.select("digest", "first").join(
            member_leaders, "digest", "left"
        )
        leader = coalesce("leader", "first.key").alias("leader")
        labelled = sketches.join(
            store(digest_leaders.select("digest", leader)), "digest", "left"
        )
        return materialise_result(
            labelled.select(
                "key", "n_shingles", coalesce("leader", "key").alias("leader")
            )
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with its ``first`` document.

    Node ids follow the hash order of the digests, so the smallest node in a group is effectively
    a random member and is likely to be representative.
    """
    first_doc = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    shared_cols = (first(name).alias(name) for name in ("n_shingles", "signature"))
    distinct_sets = (
        sketches.where("n_shingles > 0").groupBy("digest").agg(first_doc, *shared_cols)
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _band_candidates(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair the members of each shared LSH bucket with its smallest node, distinct across bands."""
    band_bytes = 2 * minhash.band_rows
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.bands)
    ]
    node_buckets = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    pivots = aggregate_by_key(
        node_buckets, "bucket", pivot=F.min("node"), size=F.count("*")
    )
    members = node_buckets.join(pivots.where("size > 1").hint("shuffle_hash"), "bucket")
    return members.select("pivot", "node").distinct().withColumn("weight", lit(1))


def _with_root_self_links(roots: DataFrame) -> DataFrame:
    return roots.unionByName(roots.select(col("root").alias("node"), "root").distinct())


def _verify_candidates(
    clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    store: Store,
) -> DataFrame:
    """Return edges within each cluster, verified on the full shingle sets.

    Only the texts of cluster members are sent to Python workers.
    """
    members = store(
        nodes.join(_with_root_self_links(clusters), "node").select(
            col("root").alias("pivot"),
            "node",
            (1 + col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("weight"),
            "first.key",
        )
    )
    member_texts = texts.join(members.select("key", "node").hint("shuffle_hash"), "key")
    payloads = store(member_texts.groupBy("node").agg(first("text").alias("payload")))
    return find_spanning_links(
        members.drop("key"), payloads, minhash.set_matcher, minhash.block_size, store
    )
