"""Key, text and sampling helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)


def sanitize_utf8(column: str) -> Column:
    """Make text safe to read in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by ``doc_id`` first. Struct fields are compared null-safely, so joins on this key
    drop no rows.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def hash128(*cols: Column | str) -> Column:
    """Compute a 128-bit hash. A 64-bit hash risks collisions across billions of values."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Hash a key to a bucket in ``[0, num_buckets)``. Deterministic across task retries."""
    return pmod(xxhash64(key), lit(num_buckets))


def aggregate_by_key(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Return one row per key with the named aggregates, for joining back to skewed data.

    Spark only applies its skew join optimisation if both sides come directly from a shuffle. Also
    grouping by the hash of the keys forces a separate shuffle of the small aggregated side.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return df.groupBy(xxhash64(*keys), *keys).agg(*agg_exprs).select(*keys, *aggregates)


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, independently of partitioning.

    A pre-filter reduces the input to about ``2 * limit`` rows in total before sorting.
    """
    sample_hash = xxhash64(lit(seed), key)
    candidates_df = df.filter(pmod(sample_hash, lit(max(df.count(), 1))) < 2 * limit)
    return candidates_df.orderBy(sample_hash, key).limit(limit)
