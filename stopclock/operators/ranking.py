"""Deduplicate and rank rows by a sort order, without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from stopclock.runtime.scratch import materialize

# monotonically_increasing_id() stores the partition id above this many bits.
_ROW_BITS = 33


def timestamp_desc_key(column: str) -> str:
    """Return a SQL sort key whose ascending order puts the latest ``column`` timestamp first."""
    return f"TIMESTAMP_NTZ '1970-01-01' - `{column}`"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the first row per key and add the per-key ``aggregates``.

    Rows are ranked by the SQL expressions in ``order``, nulls last. This uses an aggregation rather
    than a window: each task reduces even a hot key to one row before the shuffle, and it also
    works on streaming DataFrames.
    """
    sort_key = ", ".join(f"({expr}) IS NULL, {expr}" for expr in order)
    values = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    # Hash first: Spark sorts on the grouping key's eight-byte prefix, which many string ids share.
    grouped = rows.groupBy(xxhash64(*keys), *keys).agg(
        F.expr(f"min_by(struct({values}), struct({sort_key})) AS winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = (
        f"`{name}`" if name in keys else f"winner.`{name}`" for name in rows.columns
    )
    return grouped.selectExpr(*columns, *aggregates)


def global_row_number(*order: str | Column) -> Column:
    """Number rows from 1 in a single partition. Use only on tables guaranteed to be small."""
    return row_number().over(Window.orderBy(*order))


def top_n(rows: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with ``rank`` as the first column."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .select(global_row_number(*order).alias("rank"), "*")
    )


def with_row_index(
    rows: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and add a 0-based ``row_index`` by ``order``, which must have no ties.

    Range partitioning distributes the rows evenly, even if the leading sort columns are skewed.
    Each task numbers its own partition, offset by the sizes of the preceding partitions. Partition
    boundaries are sampled, so the sorted rows are materialized before they are used twice.
    """
    sorted_rows = materialize(
        rows.select(*dict.fromkeys([*order, *columns]))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*columns, monotonically_increasing_id().alias("place"))
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    # Collects only one count per shuffle partition, regardless of data size.
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = get(F.expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return sorted_rows.select(
        *columns, (offset + col("place") % (1 << _ROW_BITS)).alias("row_index")
    )
