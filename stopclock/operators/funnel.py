"""Row counts per stage, showing where rows drop out between staged positions and loaded facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from stopclock.functions import clock
from stopclock.operators import arrivals
from stopclock.operators.arrivals import NO_WEATHER, DETECTION_ORDER, Timetables
from stopclock.operators.ranking import first_per_key
from stopclock.runtime.session import create_labels_df
from stopclock.schemas import ARRIVAL_KEY
from stopclock.settings import DEFAULTS, Settings

STAGES = [
    "staged",
    "clean",
    "with_feed",
    "candidates",
    "within_radius",
    "scheduled",
    "arrivals",
    "with_weather",
    "loaded",
]

# Tie-breakers after the route cannot change an arrival's hour or route, the only values validated.
_RANKING_COLUMNS = DETECTION_ORDER[: DETECTION_ORDER.index("route_id") + 1]


def _aggregate_visits(candidates: DataFrame, settings: Settings) -> DataFrame:
    """Return the closest candidate for each stop visit, with candidate counts.

    ``pairs`` counts all candidates and ``near`` counts those within the arrival radius. Candidates
    outside the radius or without a valid scheduled time are grouped under a single null key.
    """
    is_near = col("distance_m") < settings.arrival_radius_m
    time = col("arrival_time")
    seconds = when(is_near & clock.is_gtfs_time(time), clock.gtfs_time_to_seconds(time))
    is_detection = isnotnull("scheduled_time")
    masked_cols = (
        when(is_detection, col(name)).alias(name)
        for name in (*ARRIVAL_KEY, *_RANKING_COLUMNS)
    )
    pairs = (
        candidates.withColumn(
            "scheduled_time", clock.add_seconds_to_date(col("service_date"), seconds)
        )
        .withColumnRenamed("timestamp", "actual_time")
        .select(*masked_cols, is_near.alias("is_near"))
    )
    aggregates = {"pairs": count("*"), "near": count_if("is_near")}
    return first_per_key(pairs, ARRIVAL_KEY, _RANKING_COLUMNS, **aggregates)


def compute_load_funnel(
    positions: DataFrame,
    timetables: Timetables,
    dim_weather: DataFrame,
    dim_route: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the rows at each of the nine stages. The proximity join runs only once."""
    observations = arrivals.clean_observations(positions)
    active_timetables = arrivals.in_force(observations, timetables)
    with_feed_count = (
        active_timetables.observations - active_timetables.observations_without_feed
    )
    input_counts = positions.agg(
        count("*").alias("staged"),
        lit(active_timetables.observations).alias("clean"),
        lit(with_feed_count).alias("with_feed"),
    )

    visits = _aggregate_visits(
        arrivals.find_stop_candidates(observations, active_timetables, settings),
        settings,
    )
    is_arrival = isnotnull("scheduled_time")
    has_weather = ~col("reason").eqNullSafe(NO_WEATHER)
    match_counts = arrivals.validate_arrivals(visits, dim_weather, dim_route).agg(
        F.sum("pairs").alias("candidates"),
        F.sum("near").alias("within_radius"),
        F.sum(when(is_arrival, col("pairs"))).alias("scheduled"),
        count_if(is_arrival).alias("arrivals"),
        count_if(is_arrival & has_weather).alias("with_weather"),
        count_if(is_arrival & isnull("reason")).alias("loaded"),
    )

    counts = (
        df.unpivot([], df.columns, "stage", "row_count")
        for df in (input_counts, match_counts)
    )
    return (
        create_labels_df(positions.sparkSession, "stage", STAGES)
        .join(reduce(DataFrame.union, counts), "stage")
        .selectExpr(
            "position + 1 AS step", "stage", "zeroifnull(row_count) AS row_count"
        )
    )
