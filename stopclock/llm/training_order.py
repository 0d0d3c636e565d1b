"""Write a corpus as binary shards of token ids, in the order in which training will read them.

Documents are concatenated into chains and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a slot (its position in the training order), and each shard stores
a range of slots as fixed-size records. Training can therefore read sequentially and resume at any
slot with a single seek. A complete output folder contains::

    shards/shard=N/part-*   records: token ids, their CRC-32 and the non-padding token count
    index/                  Parquet: the location and source documents of each slot
    manifest.json           the layout; written last, so it also marks the folder as complete
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    crc32,
    explode,
    expr,
    format_string,
    shiftright,
    unhex,
    xxhash64,
)

from stopclock.llm.batches import (
    Columns,
    rows_to_columns,
    map_partitions,
    lengths_to_offsets,
)
from stopclock.llm.hashing import FeistelPermutation
from stopclock.llm.tokens import Vocabulary, tokenize_into_pieces
from stopclock.llm.workspace import releasing_shuffles, workspace
from stopclock.runtime.folders import Folder

MANIFEST = "manifest.json"

# Numbering the sequences collects one count per chain, so past this cap chains grow longer instead.
_MAX_CHAINS = 1 << 18
# Documents longer than this many sequences are split across multiple chains.
_SEQUENCES_PER_PIECE = 1024
_SEQUENCE_SCHEMA = {
    "group": "long",
    "place": "long",
    "n_tokens": "int",
    "spans": "array<struct<doc_id: long, start: long, length: int>>",
    "ids": "binary",
}


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a folder of shards."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    key: str

    @property
    def record(self) -> np.dtype:
        ids_field = ("ids", self.dtype, (self.sequence_tokens,))
        return np.dtype([ids_field, ("crc32", "<u4"), ("n_tokens", "<u4")])

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.shard_sequences)

    @property
    def permutation(self) -> FeistelPermutation:
        """The invertible mapping from sequence ids to slots."""
        return FeistelPermutation(self.sequences, self.key)


def write_training_order(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_tokens: int = 4096,
    shard_sequences: int = 4096,
    chain_size: int = 1024,
    num_passes: int = 2,
) -> DataFrame:
    """Write the shards to the new folder ``path``, and return its index, one row per sequence.

    The columns are ``slot``, ``shard``, ``byte_offset``, ``sequence_id``, ``n_tokens``, ``crc32``
    and ``spans``, the document ranges in the sequence. Documents are randomly assigned to chains of
    about ``chain_size``, and only the last sequence of a chain is zero-padded. For distinct rows,
    the output depends on ``key`` but not on partitioning or row order. The shards are written in
    ``num_passes`` passes; each scans all sequences but needs shuffle space only for its own shards.

    Null or empty text produces only the EOS token, and long text spans multiple sequences. Every
    row is written, including duplicates and rows with a null id. Other columns are ignored. Empty
    input produces a manifest with no shards.
    """
    if not 0 < sequence_tokens < 1 << 24:
        raise ValueError("a sequence holds from 1 to 16,777,215 tokens")
    spark = docs.sparkSession
    num_chains = min(max(1, math.ceil(docs.count() / chain_size)), _MAX_CHAINS)
    with workspace(spark) as materialise:
        sequences = materialise(
            _build_sequences(docs, vocabulary, sequence_tokens, num_chains)
        )
        counts = dict(sequences.groupBy("group").count().collect())
        chain_offsets = lengths_to_offsets(
            np.array([counts.get(chain, 0) for chain in range(num_chains)])
        )
        layout = ShardLayout(
            int(chain_offsets[-1]),
            sequence_tokens,
            shard_sequences,
            vocabulary.dtype,
            key,
        )

        indexed_sequences = _with_slots(sequences, chain_offsets, layout)
        index = indexed_sequences.drop("ids")
        index.write.parquet(f"{path}/index")
        for shards in batched(
            range(layout.shards), math.ceil(layout.shards / num_passes) or 1
        ):
            with releasing_shuffles(spark):
                _write_shards(indexed_sequences, f"{path}/shards", shards)
    Folder(spark, path).write_bytes(
        MANIFEST, json.dumps(asdict(layout), indent=2).encode()
    )
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def _build_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int, num_chains: int
) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, vocabulary, length * _SEQUENCES_PER_PIECE, num_chains, seed=0
    )
    ordered = pieces.repartition("group").sortWithinPartitions(
        "group", xxhash64("doc_id"), "doc_id", "start", "ids"
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SEQUENCE_SCHEMA.items()
    )
    split_partition = partial(
        _split_chains, length, np.dtype(vocabulary.dtype).itemsize
    )
    return map_partitions(ordered, split_partition, schema).withColumn(
        "crc32", crc32("ids")
    )


def _split_chains(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    sequences = (
        (group, position, *sequence)
        for group, chain in groupby(pieces, itemgetter("group"))
        for position, sequence in enumerate(_split_chain(chain, length, width))
    )
    for rows in batched(sequences, max(1, (1 << 21) // length)):
        yield rows_to_columns(_SEQUENCE_SCHEMA, rows)


def _split_chain(pieces: Iterable[dict], length: int, width: int) -> Iterator[tuple]:
    """Yield the token count, spans and token ids of each sequence in one chain."""
    n_tokens, spans, chunks = 0, [], []
    for piece in pieces:
        offset = 0
        while offset < piece["length"]:
            span_length = min(piece["length"] - offset, length - n_tokens)
            spans.append((piece["doc_id"], piece["start"] + offset, span_length))
            chunks.append(piece["ids"][offset * width : (offset + span_length) * width])
            offset = offset + span_length
            n_tokens = n_tokens + span_length
            if n_tokens == length:
                yield n_tokens, spans, b"".join(chunks)
                n_tokens, spans, chunks = 0, [], []
    if n_tokens:
        yield n_tokens, spans, b"".join(chunks).ljust(length * width, b"\0")


def _with_slots(
    sequences: DataFrame, chain_offsets: np.ndarray, layout: ShardLayout
) -> DataFrame:
    @arrow_udf("struct<sequence_id: long, slot: long>")
    def assign_slots(chain_ids: pa.Array, positions: pa.Array) -> pa.Array:
        sequence_ids = chain_offsets[chain_ids.to_numpy()] + positions.to_numpy()
        slots = layout.permutation(sequence_ids)
        return pa.StructArray.from_arrays(
            [sequence_ids, slots], ["sequence_id", "slot"]
        )

    # The explode stops Spark from pushing down slot filters and evaluating the UDF twice.
    assigned = sequences.withColumn(
        "seat", explode(array(assign_slots("group", "place")))
    )
    return assigned.selectExpr(
        "seat.slot",
        f"seat.slot div {layout.shard_sequences} AS shard",
        f"seat.slot % {layout.shard_sequences} * {layout.record.itemsize} AS byte_offset",
        "seat.sequence_id",
        "n_tokens",
        "crc32",
        "spans",
        "ids",
    )


def _little_endian(column: str, num_bytes: int) -> Column:
    octets = (shiftright(column, 8 * i).bitwiseAND(255) for i in range(num_bytes))
    return unhex(format_string("%02x" * num_bytes, *octets))


def _write_shards(
    indexed_sequences: DataFrame, path: str, shards: Sequence[int]
) -> None:
    """Write the given shards. Slots are dense, so range partitioning needs no sampling.

    Spark's text writer writes bytes unchanged on any file system, and commits only one attempt of
    each task. Its mandatory line separator doubles as the most significant byte of ``n_tokens``.
    """
    shuffle_partitions = int(
        indexed_sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(shuffle_partitions, len(shards))
    record = concat("ids", _little_endian("crc32", 4), _little_endian("n_tokens", 3))
    (
        indexed_sequences.filter(col("shard").between(shards[0], shards[-1]))
        .select("shard", "slot", record.alias("record"))
        .repartitionById(
            num_tasks,
            expr(f"int((shard - {shards[0]}) * {num_tasks} div {len(shards)})"),
        )
        .sortWithinPartitions("shard", "slot")
        .select("shard", col("record").cast("string"))
        .write.partitionBy("shard")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(path, compression="none", lineSep="\0")
    )


class ShardReader:
    """Reads a complete shard folder from a training process, without Spark."""

    def __init__(self, path: str) -> None:
        location = path if ":/" in path else Path(path).resolve()
        self._files, self._root = fs.FileSystem.from_uri(location)
        with self._files.open_input_stream(f"{self._root}/{MANIFEST}") as manifest:
            self.layout = ShardLayout(**json.loads(manifest.read()))

    def read(self, start: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each slot from ``start`` with its unpadded token ids. Raise on a corrupt record."""
        layout = self.layout
        record_size = self.layout.record.itemsize
        slot = start
        while slot < layout.sequences:
            shard, position = divmod(slot, layout.shard_sequences)
            with self._files.open_input_file(self._shard_file(shard)) as file:
                file.seek(position * record_size)
                for _ in range(
                    min(layout.shard_sequences - position, layout.sequences - slot)
                ):
                    record = np.frombuffer(
                        file.read(record_size), layout.record, count=1
                    )[0]
                    if zlib.crc32(record["ids"]) != record["crc32"]:
                        raise ValueError(f"slot {slot} in shard {shard} is damaged")
                    yield slot, record["ids"][: record["n_tokens"]]
                    slot += 1

    def _shard_file(self, shard: int) -> str:
        entries = self._files.get_file_info(
            fs.FileSelector(f"{self._root}/shards/shard={shard}")
        )
        (file_path,) = (
            entry.path for entry in entries if entry.base_name.startswith("part-")
        )
        return file_path
