"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from stopclock.llm.batches import (
    Columns,
    binary_column,
    map_partitions,
    lengths_to_offsets,
    slice_by_bytes,
)
from stopclock.llm.tokens import Vocabulary, tokenize_into_pieces

# Number of low bits in a sequence id that hold the bin index. The high bits hold the group.
_BIN_BITS = 32


class FirstFitPacker:
    """Packs equal-capacity bins, using a tournament tree of the maximum free space per subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and offset."""
        if size > self._capacity:
            raise ValueError(f"{size} does not fit into {self._capacity}")
        if self._room[1] < size:
            self._double()
        free_space = self._room
        n_bins = len(self._room) // 2
        node = 1
        while node < n_bins:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - n_bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        n_bins = len(self._room) // 2
        free_space = (
            [0] * (2 * n_bins) + self._room[n_bins:] + [self._capacity] * n_bins
        )
        for node in range(2 * n_bins - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        self._room = free_space


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    group_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Pack documents, returning one row per piece with its ``sequence_id`` and ``offset``.

    ``start`` and ``length`` locate the piece within its document's ``doc_tokens``, and ``ids``
    holds its token ids as little-endian 32-bit integers. Only documents longer than a sequence are
    split. Pieces are assigned to random groups of about ``group_size`` documents, which are packed
    independently: Spark sorts each group by descending length, and each task tracks only the free
    space in its bins.

    A null or empty text yields only the end token. Length ties are broken by ``doc_id`` and
    ``start``. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    n_groups = max(1, math.ceil(docs.count() / group_size))
    pieces = tokenize_into_pieces(docs, vocabulary, capacity, n_groups, seed)
    # Groups are similar in size, so round-robin balances partitions better than hash partitioning.
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = pieces.repartitionById(
        n_partitions, (col("group") % n_partitions).cast("int")
    )
    ordered = partitioned.sortWithinPartitions(
        "group", desc("length"), "doc_id", "start", "ids"
    )
    schema = (
        "doc_id long, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    return map_partitions(
        ordered, partial(_pack_partition, capacity, vocabulary.dtype), schema
    )


def _pack_partition(
    capacity: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_group = None
    packer = FirstFitPacker(capacity)
    for batch in (
        source[span]
        for source in batches
        for span in slice_by_bytes(source["ids"], 4 << 20)
    ):
        lengths = batch["length"].to_numpy()
        sequence_ids = []
        offsets = []
        for group, length in zip(
            batch["group"].to_pylist(), lengths.tolist(), strict=True
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(capacity)
            bin_index, offset = packer.place(length)
            sequence_ids.append(group << _BIN_BITS | bin_index)
            offsets.append(offset)
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype).astype("<u4")
        yield {
            **{
                name: batch[name]
                for name in ("doc_id", "start", "length", "doc_tokens")
            },
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": binary_column(ids, lengths_to_offsets(lengths)),
        }


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``. ``ids`` is padded to
    ``capacity``, unless the number of tokens is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_len = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, (4 * padded_len).cast("int"), lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )
