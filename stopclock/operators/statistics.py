"""Distribution statistics computed without collecting a column's values on a single node."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from stopclock.functions.numeric import clip
from stopclock.runtime.scratch import materialize
from stopclock.runtime.session import create_labels_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Bucket width for locating quartiles. Two years of epoch seconds give about a million buckets.
_RANGE_WIDTH = 64

# A KLL sketch of this size has a normalized rank error of about 0.02%.
_SKETCH_SIZE = 16_384


def frequencies(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Count each non-null ``value`` per column, identified by its ``position`` in ``columns``."""
    exploded = posexplode(array(*(column.cast("double") for column in columns)))
    non_null_values = df.select(exploded.alias("position", "value")).filter(
        isnotnull("value")
    )
    return non_null_values.groupBy("position", "value").count()


def _quantile_indices(share: float) -> tuple[Column, Column, Column]:
    """Return a quantile's 0-based index in the sorted values as (floor, fractional, ceiling)."""
    index = (col("value_count") - 1) * share
    return floor(index), index, ceil(index)


def _quartile_ranges(value_counts: DataFrame) -> DataFrame:
    """Return the value count, mean and buckets containing a quartile for each ``position``."""
    column_window = Window.partitionBy("position")
    buckets = value_counts.groupBy("position", "range").agg(
        F.sum("count").alias("count"), F.sum(col("value") * col("count")).alias("sum")
    )
    contains_quartile = lit(False)
    for lower_index, _, upper_index in map(_quantile_indices, QUARTILES.values()):
        contains_quartile |= (lower_index < col("up_to")) & (
            upper_index >= col("up_to") - col("count")
        )
    return (
        buckets.withColumn("up_to", F.sum("count").over(column_window.orderBy("range")))
        .withColumn("value_count", F.sum("count").over(column_window))
        .groupBy("position", "value_count")
        .agg(
            (F.sum("sum") / F.sum("count")).alias("mean"),
            collect_list(when(contains_quartile, col("range"))).alias(
                "quartile_ranges"
            ),
        )
    )


def _quantile(share: float) -> Column:
    lower_index, index, upper_index = _quantile_indices(share)
    lower, upper = (
        F.min(when(col("up_to") > i, col("min"))) for i in (lower_index, upper_index)
    )
    return lower + (upper - lower) * F.max(index - lower_index)


def summarize(value_counts: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per non-empty ``position``.

    Spark's exact ``percentile`` collects a column's distinct values in one task. Instead, a first
    pass over ``value_counts`` (the output of :func:`frequencies`) finds the few buckets containing
    a quartile. A second keeps individual values for those buckets only, and aggregates every other
    bucket to one row.
    """
    value = col("value")
    value_counts = value_counts.withColumn("range", floor(value / _RANGE_WIDTH))
    quartile_candidate = when(array_contains("quartile_ranges", col("range")), value)
    return (
        # Safe to broadcast: one row per described column, with at most six buckets.
        value_counts.join(broadcast(_quartile_ranges(value_counts)), "position")
        .groupBy("position", "value_count", "mean", "range", quartile_candidate)
        .agg(
            F.sum("count").alias("count"),
            F.sum(col("count") * (value - col("mean")) ** 2).alias("squares"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
        .withColumn(
            "up_to", F.sum("count").over(Window.partitionBy("position").orderBy("min"))
        )
        .groupBy("position", "value_count", "mean")
        .agg(
            sqrt(try_divide(F.sum("squares"), F.sum("count") - 1)).alias("std"),
            F.min("min").alias("min"),
            *(_quantile(share).alias(name) for name, share in QUARTILES.items()),
            F.max("max").alias("max"),
        )
    )


def describe(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return :func:`summarize` statistics per ``column_name``, including columns with no values."""
    summary = summarize(materialize(frequencies(df, list(columns.values()))))
    column_labels = create_labels_df(df.sparkSession, "column_name", list(columns))
    return (
        column_labels.join(summary, "position", "left")
        .drop("position")
        .fillna(0, ["value_count"])
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per column in one pass."""

    def summarize_column(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        )

    def estimate_quantile(share: float) -> Column:
        estimate = kll_sketch_get_quantile_double("sketch", lit(share))
        return when(col("value_count") > 0, estimate)

    sketches = df.agg(array(*map(summarize_column, columns)).alias("all")).select(
        inline("all")
    )
    quartiles = (
        estimate_quantile(share).alias(name) for name, share in QUARTILES.items()
    )
    return sketches.select("column_name", "value_count", "min", *quartiles, "max")


def _flag_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its count, the quartiles and, for outliers, its ``side``."""
    value_counts = materialize(frequencies(df, [col(column)]))
    value = col("value")
    iqr_margin = (col("p75") - col("p25")) * 1.5
    side = when(value < col("p25") - iqr_margin, "low").when(
        value > col("p75") + iqr_margin, "high"
    )
    quartiles = broadcast(summarize(value_counts).select("position", *QUARTILES))
    typed_value = value.cast(df.schema[column].dataType)
    return value_counts.join(quartiles, "position").withColumns(
        {"side": side, "value": typed_value}
    )


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row: quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts."""

    def count_outliers(side: str) -> Column:
        outlier_count = F.sum(when(col("side") == side, col("count")))
        return zeroifnull(outlier_count).alias(f"{side}_outliers")

    inlier_value = when(isnull("side"), col("value"))
    return _flag_outliers(df, column).agg(
        F.max("p25").alias("q1"),
        F.max("p50").alias("median"),
        F.max("p75").alias("q3"),
        F.min(inlier_value).alias("lower_whisker"),
        F.max(inlier_value).alias("upper_whisker"),
        count_outliers("low"),
        count_outliers("high"),
    )


def box_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return distinct values beyond the :func:`box_stats` whiskers, with their side and count."""
    return (
        _flag_outliers(df, column)
        .filter(isnotnull("side"))
        .select("value", "side", "count")
    )


def histogram(value_counts: DataFrame, bins: int) -> DataFrame:
    """Sum ``count`` into equal-width bins over the observed range of ``value``.

    Empty input yields no bins. The last bin includes its upper edge, and a single distinct value
    is centered in a range of width 1. ``value_counts`` is scanned twice.
    """
    low, high = value_counts.agg(F.min("value"), F.max("value")).first()
    all_bins = value_counts.sparkSession.range(
        0 if low is None else bins, numPartitions=1
    )
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    # Multiply before dividing so that rounding error cannot move an integer off a bin edge.
    bin_index = least(floor((col("value") - low) * bins / (high - low)), lit(bins - 1))
    bin_counts = value_counts.groupBy(bin_index.alias("id")).agg(
        F.sum("count").alias("count")
    )
    return all_bins.join(bin_counts, "id", "left").select(
        col("id").cast("int").alias("bin"),
        (col("id") * (high - low) / bins + low).alias("lower_edge"),
        ((col("id") + 1) * (high - low) / bins + low).alias("upper_edge"),
        zeroifnull("count").alias("count"),
    )


def correlations(
    df: DataFrame, measure: str, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, excluding nulls pairwise.

    ``group_columns`` must have low combined cardinality, as hourly weather does. Rows are
    pre-aggregated by those columns, so pairs are expanded per group rather than per row. The
    correlation is null if either column is constant.
    """
    names = [measure, *group_columns]
    group_stats = df.groupBy(*group_columns, isnull(measure)).agg(
        count("*").alias("count"),
        struct(
            avg(measure).alias("mean"),
            var_pop(measure).alias("variance"),
            F.min(measure).cast("double").alias("min"),
            F.max(measure).cast("double").alias("max"),
        ).alias(measure),
    )
    stats_type = group_stats.schema[measure].dataType
    key_stats = [
        struct(name, lit(0), name, name).cast(stats_type) for name in group_columns
    ]
    stats_by_name = map_from_arrays(lit(names), array(measure, *key_stats))
    pairs_sql = ", ".join(
        f"struct('{a}' AS column_a, '{b}' AS column_b)" for a in names for b in names
    )
    all_pairs = expr(f"inline(array({pairs_sql}))")
    observed_pairs = (
        group_stats.select("count", stats_by_name.alias("by_name"))
        .select("*", all_pairs)
        .selectExpr("*", "by_name[column_a] AS a", "by_name[column_b] AS b")
        .filter(isnotnull("a.mean") & isnotnull("b.mean"))
        .groupBy("column_a", "column_b")
        .agg(
            F.sum("count").alias("pair_count"),
            _pearson_from_groups().alias("correlation"),
        )
    )
    matrix = df.sparkSession.range(1, numPartitions=1).select(all_pairs)
    return matrix.join(observed_pairs, ["column_a", "column_b"], "left").fillna(
        0, ["pair_count"]
    )


def _pearson_from_groups() -> Column:
    """Compute the Pearson correlation from the per-group statistics ``a`` and ``b``.

    At most one of the two columns may vary within a group.
    """

    def between_group_covariance(left: str, right: str) -> Column:
        x = col(f"{left}.mean")
        y = col(f"{right}.mean")
        return _weighted_mean(x * y) - _weighted_mean(x) * _weighted_mean(y)

    def total_variance(side: str) -> Column:
        return between_group_covariance(side, side) + _weighted_mean(
            col(f"{side}.variance")
        )

    variance_product = total_variance("a") * total_variance("b")
    pearson = when(
        variance_product > 0,
        clip(between_group_covariance("a", "b") / sqrt(variance_product), 1),
    )
    both_vary = (F.min("a.min") < F.max("a.max")) & (F.min("b.min") < F.max("b.max"))
    return when(
        both_vary, when(col("column_a") == col("column_b"), 1.0).otherwise(pearson)
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")
