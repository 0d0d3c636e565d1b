"""Upsert logic shared by all stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Merge ``source`` into ``target`` without deleting rows.

    Both must be unique on the non-null ``keys``. Matched rows take ``update_columns`` from the
    source and all other columns from the target, including nulls. Target columns missing from the
    source are null in inserted rows. The result has the target columns and ``action``.
    """
    old = target.withColumn("present", lit(True)).alias("old")
    new = source.withColumn("present", lit(True)).alias("new")
    is_insert = col("old.present").isNull()
    is_target_only = col("new.present").isNull()

    def merge_column(name: str) -> Column:
        if name in keys:
            return col(name)
        if name not in source.columns:
            return col(f"old.{name}")
        use_source = ~is_target_only if name in update_columns else is_insert
        return when(use_source, col(f"new.{name}")).otherwise(col(f"old.{name}"))

    action = when(is_insert, INSERTED).when(is_target_only, KEPT).otherwise(UPDATED)
    return old.join(new, list(keys), "full").select(
        *(merge_column(name).alias(name) for name in target.columns),
        action.alias(ACTION),
    )


def changed_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the source rows that are new or differ from the target in ``update_columns``."""
    values = struct(*keys, *update_columns)
    existing = target.select(xxhash64(*keys).alias("known_hash"), values.alias("known"))
    # The hash is the first join key, because Spark sorts by it much faster than by the struct.
    is_unchanged = (xxhash64(*keys) == col("known_hash")) & (values == col("known"))
    return source.join(existing, is_unchanged, "left_anti")


def classify_upsert_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source keys and whether :func:`upsert` would insert or update each."""
    existing = target.select(*keys, lit(UPDATED).alias(ACTION))
    return (
        source.select(*keys)
        .join(existing, list(keys), "left")
        .fillna(INSERTED, [ACTION])
    )


def require_unique(rows: DataFrame, column: str) -> DataFrame:
    """Fail any job that reads ``column`` if it has duplicates, e.g. from a hash collision."""
    is_duplicate = count("*").over(Window.partitionBy(column)) > 1
    error = raise_error(format_string(f"two rows share the {column} %s", column))
    return rows.withColumn(column, when(is_duplicate, error).otherwise(col(column)))
