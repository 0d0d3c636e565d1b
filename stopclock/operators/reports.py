"""Report tables for the delay analysis. Each function takes the mart DataFrame.

``events`` counts rows, including those with a null delay, and ``mean_delay`` is never clipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stopclock.functions.clock import epoch_seconds
from stopclock.functions.labels import PARTS_OF_DAY, WEEKDAYS, weekday_label
from stopclock.functions.numeric import clip
from stopclock.operators import statistics
from stopclock.operators.ranking import global_row_number, top_n
from stopclock.runtime.scratch import materialize
from stopclock.runtime.session import create_labels_df
from stopclock.schemas import ANALYSIS_COLUMNS
from stopclock.settings import DEFAULTS, Settings

WEATHER_MEASURES = ["temp", "rain", "wind_speed", "humidity", "cloudiness"]
CALENDAR_COLUMNS = ["year", "month", "day", "hour", "minute", "weekday"]
NUMERIC_COLUMNS = ["delay_seconds", *CALENDAR_COLUMNS, *WEATHER_MEASURES]
TIME_COLUMNS = ["scheduled_time", "actual_time", "date_iso"]
ENTITIES = {"routes": "route_id", "stops": "stop_id", "vehicles": "vehicle_natural_id"}

# An HLL sketch with 2^14 registers has a standard error of about 0.8%.
_SKETCH_BITS = 14


def mean_delay_by(mart: DataFrame, *keys: str) -> DataFrame:
    """Compute ``events`` and ``mean_delay`` per group. ``mart`` may be a streaming DataFrame."""
    return mart.groupBy(*keys).agg(
        F.count("*").alias("events"), avg("delay_seconds").alias("mean_delay")
    )


def delay_by_hour(mart: DataFrame) -> DataFrame:
    """Compute the mean delay by hour of actual arrival."""
    return mean_delay_by(mart, "hour")


def delay_by_weekday(mart: DataFrame) -> DataFrame:
    """Compute the mean delay by day of the week."""
    label = weekday_label(col("weekday")).alias("weekday_label")
    return mean_delay_by(mart, "weekday").select(
        "weekday", label, "events", "mean_delay"
    )


def delay_by_part_of_day(mart: DataFrame) -> DataFrame:
    """Compute the mean delay for morning, afternoon, evening and night, including empty groups."""
    day_parts = create_labels_df(mart.sparkSession, "part_of_day", list(PARTS_OF_DAY))
    return day_parts.join(
        mean_delay_by(mart, "part_of_day"), "part_of_day", "left"
    ).selectExpr(
        "position + 1 AS position",
        "part_of_day",
        "zeroifnull(events) AS events",
        "mean_delay",
    )


def delay_hour_weekday_pivot(mart: DataFrame) -> DataFrame:
    """Pivot mean delay for a heat map: one row per hour, always with all seven weekday columns."""
    delays = mart.filter(isnotnull("delay_seconds"))
    pivoted = (
        delays.groupBy("hour").pivot("weekday", list(range(7))).avg("delay_seconds")
    )
    return pivoted.toDF("hour", *(day.lower() for day in WEEKDAYS))


def delay_by_weather(mart: DataFrame) -> DataFrame:
    """Compute the mean delay per weather category, ranked in ascending order."""
    rank = global_row_number(asc_nulls_last("mean_delay"), "weather_category")
    return mean_delay_by(mart, "weather_category").select(rank.alias("rank"), "*")


def delay_by_route_type(mart: DataFrame) -> DataFrame:
    """Compute mean delay and event count per transport mode, each ranked in descending order."""
    return mean_delay_by(mart, "route_type").withColumns(
        {
            "delay_rank": global_row_number(
                desc_nulls_last("mean_delay"), "route_type"
            ),
            "events_rank": global_row_number(desc("events"), "route_type"),
        }
    )


def top_delayed_routes(mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the named routes with the highest mean delay, with no minimum event count."""
    routes = mean_delay_by(mart, "route_id", "route_name").dropna()
    label = format_string("%s (%s)", "route_name", "route_id").alias("label")
    top_routes = top_n(routes, count, desc("mean_delay"), "route_id")
    return top_routes.select(
        "rank", "route_id", "route_name", label, "events", "mean_delay"
    )


def delay_sections(mart: DataFrame) -> DataFrame:
    """Compute event count and mean delay, overall and for seven breakdowns, in long format.

    The mart is aggregated once at the finest grain, then rolled up into each section.
    """
    group_columns = [
        "hour",
        "weekday",
        "part_of_day",
        "weather_category",
        "route_type",
        "route_id",
    ]
    section_keys = {
        "all": lit("all"),
        **{name: col(name).cast("string") for name in group_columns},
        "hour_weekday": concat_ws("/", "hour", "weekday"),
    }
    sections = map_from_arrays(lit(list(section_keys)), array(*section_keys.values()))
    preaggregated = mart.groupBy(group_columns).agg(
        F.count("*").alias("events"),
        F.count("delay_seconds").alias("delays"),
        F.sum("delay_seconds").alias("seconds"),
    )
    return (
        preaggregated.select("*", explode(sections).alias("section", "item"))
        .groupBy("section", "item")
        .agg(
            F.sum("events").alias("events"),
            try_divide(F.sum("seconds"), F.sum("delays")).alias("mean_delay"),
        )
    )


def dataset_overview(mart: DataFrame) -> DataFrame:
    """Return one row: row count, date range and exact distinct route, stop and vehicle counts."""
    return mart.agg(
        F.count("*").alias("row_count"),
        F.min("date_iso").alias("first_date"),
        F.max("date_iso").alias("last_date"),
        *(count_distinct(column).alias(name) for name, column in ENTITIES.items()),
    )


def approx_distinct_entities(mart: DataFrame) -> DataFrame:
    """Estimate distinct routes, stops and vehicles per transport mode and overall (``All``)."""

    def build_sketch(column: str) -> Column:
        # Hash the ids first, because the sketch ignores empty strings, which are valid ids.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    sketches = mart.groupBy("route_type").agg(
        F.count("*").alias("events"),
        *(build_sketch(column).alias(name) for name, column in ENTITIES.items()),
    )
    total_placeholder = create_labels_df(mart.sparkSession, "route_type", ["All"])
    return (
        sketches.withColumn("route_type", explode(array("route_type", lit("All"))))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("route_type")
        .agg(
            zeroifnull(F.sum("events")).alias("events"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ENTITIES
            ),
        )
    )


def missing_values(mart: DataFrame) -> DataFrame:
    """Count nulls per analysis column, omitting columns that have none."""
    null_counts = mart.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in ANALYSIS_COLUMNS)
    )
    return null_counts.unpivot([], ANALYSIS_COLUMNS, "column_name", "missing").filter(
        "missing > 0"
    )


def describe_columns(mart: DataFrame) -> DataFrame:
    """Compute summary statistics with exact quartiles per column. Times are in epoch seconds."""
    columns = {name: col(name) for name in NUMERIC_COLUMNS}
    columns |= {name: epoch_seconds(col(name)) for name in TIME_COLUMNS}
    std = when(col("column_name").isin(NUMERIC_COLUMNS), col("std"))
    return statistics.describe(mart, columns).withColumn("std", std)


def approx_describe_columns(mart: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the numeric columns in a single pass."""
    return statistics.approx_describe(mart, NUMERIC_COLUMNS)


def delay_summary(mart: DataFrame) -> DataFrame:
    """Summarize the delay in one row: count, mean, exact median, sample stddev, min and max."""
    return statistics.describe(mart, {"delay": col("delay_seconds")}).selectExpr(
        "value_count AS delays",
        "mean AS mean_delay",
        "p50 AS median_delay",
        "std AS std_delay",
        "int(min) AS min_delay",
        "int(max) AS max_delay",
    )


def delay_histogram(
    mart: DataFrame, settings: Settings = DEFAULTS, bins: int = 80
) -> DataFrame:
    """Compute a histogram of the clipped delay. The outer bins include the tails."""
    clipped_delay = clip(col("delay_seconds"), settings.clip_seconds)
    value_counts = materialize(statistics.frequencies(mart, [clipped_delay]))
    return statistics.histogram(value_counts, bins).withColumnRenamed("count", "events")


def delay_box_stats(mart: DataFrame) -> DataFrame:
    """Compute box plot statistics for the unclipped delay."""
    return statistics.box_stats(mart, "delay_seconds")


def delay_outliers(mart: DataFrame) -> DataFrame:
    """Return the distinct delays beyond the box plot whiskers, with their event counts."""
    return statistics.box_outliers(mart, "delay_seconds").toDF(
        "delay_seconds", "side", "events"
    )


def correlation_matrix(mart: DataFrame) -> DataFrame:
    """Compute pairwise correlations between delay, the weather measures, hour and weekday."""
    return statistics.correlations(
        mart, "delay_seconds", [*WEATHER_MEASURES, "hour", "weekday"]
    )


def weather_delay_sample(
    mart: DataFrame, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Sample ``size`` rows uniformly by taking the lowest seeded hashes of the event id.

    A hash threshold first filters the input to about twice the sample size. Without it, every task
    would send its own top ``size`` rows to the single task that merges them.
    """
    points = mart.select("event_id", "delay_seconds", "temp", "rain")
    normalized_hash = xxhash64(lit(seed), "event_id") / 2.0**64 + 0.5
    candidates = points.filter(
        normalized_hash <= (2 * size + 100) / max(points.count(), 1)
    )
    return candidates.orderBy(normalized_hash, "event_id").limit(size)
