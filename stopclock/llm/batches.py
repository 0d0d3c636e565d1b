"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.runtime.folders import Folder
from stopclock.runtime.scratch import scratch_path

# Columnar output: maps each column name to an array or list of values.
type Columns = dict[str, object]

_ARCHIVE = "stopclock-sources.zip"
_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        scratch_dir = scratch_path(spark)
        Folder(spark, scratch_dir).write_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{scratch_dir}/{_ARCHIVE}")


def _ddl_to_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's non-empty Arrow batches."""
    arrow_schema = _ddl_to_arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Like :func:`map_batches`, but limit each batch to about ``max_bytes`` of ``column`` data."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[column], max_bytes):
                yield func(batch[row_slice])

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    arrow_schema = _ddl_to_arrow_schema(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group.combine_chunks().to_batches()[0]), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def rows_to_columns(names: Iterable[str], rows: list[tuple]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts. A slice exceeds ``max_bytes`` by at most its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offset."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy()
    is_blank = pc.binary_length(pc.list_element(word_lists, 0)).to_numpy() == 0
    if is_blank.any():
        words = words.filter(pc.not_equal(words, ""))
    return words.dictionary_encode(), lengths_to_offsets(counts - is_blank)
