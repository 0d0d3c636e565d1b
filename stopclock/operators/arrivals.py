"""Infer stop arrivals and their delays from vehicle positions and timetables."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stopclock.functions import clock
from stopclock.functions.text import strip_agency_prefix
from stopclock.operators import proximity
from stopclock.runtime.session import create_small_df
from stopclock.schemas import ARRIVAL_KEY, ARRIVALS, REJECTED_ARRIVALS
from stopclock.settings import DEFAULTS, Settings

NO_WEATHER = "no_weather"
UNKNOWN_ROUTE = "unknown_route"

# Sort order for ranking the detections of one scheduled visit; the first becomes the arrival.
DETECTION_ORDER = [
    "distance_m",
    "actual_time",
    "vehicle_id",
    "route_id",
    "lat",
    "lon",
    "status",
]

_CALENDAR_SCHEMA = {"service_date": "date", "feed_id": "bigint"}
_SKEWED_TRIPS_SCHEMA = {"trip_id": "string", "lanes": "int"}


class Timetables(NamedTuple):
    """The feed registry and the staged timetable tables used for matching."""

    feeds: DataFrame
    routes: DataFrame
    stops: DataFrame
    stop_times: DataFrame


class ActiveTimetables(NamedTuple):
    """The timetable data needed to match one set of observations; see :func:`in_force`."""

    calendar: DataFrame
    busy_trips: DataFrame
    stops: DataFrame
    stop_times: DataFrame
    observations: int
    observations_without_feed: int


def clean_observations(positions: DataFrame) -> DataFrame:
    """Keep positions with coordinates, a trip and a route, and normalise ids to match timetables.

    A missing service date defaults to the date of the timestamp.
    """
    has_location = (col("lat") != 0) & (col("lon") != 0)
    return positions.filter(
        has_location & (col("trip_id") != "") & isnotnull("route_id")
    ).select(
        "vehicle_id",
        strip_agency_prefix(col("trip_id")).alias("trip_id"),
        strip_agency_prefix(col("route_id")).alias("route_id"),
        "lat",
        "lon",
        "timestamp",
        "status",
        coalesce("service_date", col("timestamp").cast("date")).alias("service_date"),
    )


def _resolve_active_feeds(daily_counts: DataFrame, feeds: DataFrame) -> DataFrame:
    """Select the most recently loaded feed that covers each service date.

    Only distinct dates are joined to the registry, so the cost does not depend on the number of
    observations or the length of a feed's date range.
    """
    covers_date = col("service_date").between(
        col("feed_start_date"), col("feed_end_date")
    )
    latest_feed = F.max(struct("loaded_at", col("id").alias("feed_id"), "feed_version"))
    return (
        daily_counts.join(feeds, covers_date, "left")
        .groupBy("service_date", "observations")
        .agg(latest_feed.alias("feed"), F.count("id").alias("covering_feeds"))
        .select("service_date", "feed.*", "covering_feeds", "observations")
        .drop("loaded_at")
    )


def feed_coverage(observations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count observations per service date and add the active feed, or nulls if there is none."""
    daily_counts = observations.groupBy("service_date").agg(
        F.count("*").alias("observations")
    )
    return _resolve_active_feeds(daily_counts, feeds)


def in_force(
    observations: DataFrame, timetables: Timetables | ActiveTimetables
) -> ActiveTimetables:
    """Resolve the active feed for each observed date and filter the timetables to those feeds.

    The same pass finds skewed trips, which have more observations than an average partition, and
    the number of salt buckets (``lanes``) for each. Collects one row per date and at most one per
    shuffle partition.
    """
    if isinstance(timetables, ActiveTimetables):
        return timetables
    spark = observations.sparkSession
    count_sum = F.sum("count").alias("observations")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = observations.groupBy("service_date", "trip_id").count()
    coverage = _resolve_active_feeds(
        counts.groupBy("service_date").agg(count_sum), timetables.feeds
    )
    top_trips = (
        counts.groupBy("trip_id")
        .agg(count_sum)
        .orderBy(desc("observations"))
        .limit(num_partitions)
    )
    stats = coverage.unionByName(top_trips, allowMissingColumns=True).collect()

    total_count = sum(row.observations for row in stats if row.trip_id is None)
    covered_dates = [row for row in stats if row.feed_id is not None]
    trips = [row for row in stats if row.trip_id is not None]
    salt_buckets = [
        (row.trip_id, math.ceil(row.observations * num_partitions / total_count))
        for row in trips
    ]
    is_active_feed = col("feed_id").isin(sorted({row.feed_id for row in covered_dates}))
    return ActiveTimetables(
        create_small_df(
            spark,
            _CALENDAR_SCHEMA,
            [(row.service_date, row.feed_id) for row in covered_dates],
        ),
        create_small_df(
            spark,
            _SKEWED_TRIPS_SCHEMA,
            [(trip, count) for trip, count in salt_buckets if count > 1],
        ),
        timetables.stops.filter(is_active_feed),
        timetables.stop_times.filter(is_active_feed),
        total_count,
        total_count - sum(row.observations for row in covered_dates),
    )


def _with_feed(observations: DataFrame, active: ActiveTimetables) -> DataFrame:
    return observations.join(broadcast(active.calendar), "service_date")


def uncovered_summary(coverage: DataFrame) -> DataFrame:
    """Return a one-row summary of the observations in :func:`feed_coverage` that have no feed."""
    undated_count = when(isnull("service_date"), col("observations"))
    return coverage.filter(isnull("feed_id")).agg(
        zeroifnull(F.sum("observations")).alias("uncovered"),
        zeroifnull(F.sum(undated_count)).alias("undated"),
        F.count("service_date").alias("service_dates"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )


def unmatched_trips(observations: DataFrame, timetables: Timetables) -> DataFrame:
    """Return observed trips that have no stop times in the active feed and so produce no facts."""
    active = in_force(observations, timetables)
    scheduled_trips = active.stop_times.select("feed_id", "trip_id").distinct()
    return (
        _with_feed(observations, active)
        .groupBy("feed_id", "trip_id")
        .agg(
            F.count("*").alias("observations"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
        .join(scheduled_trips, ["feed_id", "trip_id"], "left_anti")
    )


def find_stop_candidates(
    observations: DataFrame,
    timetables: Timetables | ActiveTimetables,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each observation to every nearby stop on its trip and compute the distance.

    Only the feed active on the service date is used. Time and stop sequence are ignored, and
    duplicate rows in any input fan out in the join.
    """
    active = in_force(observations, timetables)
    proximity_join = proximity.ProximityJoin(
        active.busy_trips, settings.box_lat_degrees
    )
    visits = proximity_join.visits(active.stop_times, active.stops)
    return proximity_join.pair(
        _with_feed(observations, active), visits, settings
    ).select(
        "feed_id",
        "vehicle_id",
        "trip_id",
        "route_id",
        "service_date",
        "timestamp",
        "lat",
        "lon",
        "status",
        "stop_id",
        "arrival_time",
        "distance_m",
    )


def find_stop_detections(
    observations: DataFrame,
    timetables: Timetables | ActiveTimetables,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the candidates within the arrival radius that have a parseable scheduled time.

    Timetable rows are deduplicated to avoid join fan-out with duplicate positions. This happens
    after they are repartitioned for the join, so they are shuffled only once.
    """
    active = in_force(observations, timetables)
    arrival_time = col("arrival_time")
    stop_times = active.stop_times.filter(clock.is_gtfs_time(arrival_time)).select(
        "feed_id",
        "trip_id",
        "stop_id",
        clock.gtfs_time_to_seconds(arrival_time).alias("due"),
    )
    stops = active.stops.select("feed_id", "stop_id", "stop_lat", "stop_lon")
    nearby_df = proximity.prefilter_near_stops(
        _with_feed(observations, active), stops, settings
    )
    proximity_join = proximity.ProximityJoin(
        active.busy_trips, proximity.radius_in_degrees(settings)
    )
    visits = (
        proximity_join.visits(stop_times, stops.distinct())
        .repartition("meeting")
        .distinct()
    )
    return (
        proximity_join.pair(nearby_df, visits, settings)
        .filter(col("distance_m") < settings.arrival_radius_m)
        .withColumn(
            "scheduled_time", clock.add_seconds_to_date(col("service_date"), col("due"))
        )
        .withColumnRenamed("timestamp", "actual_time")
        .select(*ARRIVAL_KEY, *DETECTION_ORDER, "service_date")
    )


def select_closest_detections(detections: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate detections, or earlier results of this function, to one arrival per visit.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    """
    visit_window = Window.partitionBy(xxhash64(*ARRIVAL_KEY), *ARRIVAL_KEY)
    rank = row_number().over(
        visit_window.orderBy(*map(asc_nulls_last, DETECTION_ORDER))
    )
    delay = clock.delay_seconds(col("actual_time"), col("scheduled_time"))
    closest_df = detections.withColumn("rank", rank).filter(col("rank") == 1)
    return closest_df.withColumn("delay_seconds", delay).select(
        *ARRIVALS, "distance_m", *extra_columns
    )


def compute_stop_arrivals(
    observations: DataFrame,
    timetables: Timetables | ActiveTimetables,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each trip's arrival time and delay at each stop from its closest observed position.

    The vehicle is not part of the key, and one position can match both visits of a loop trip.
    """
    return select_closest_detections(
        find_stop_detections(observations, timetables, settings)
    )


def validate_arrivals(
    arrivals: DataFrame, dim_weather: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Add each arrival's ``weather_hour`` and rejection ``reason``, which is null if valid."""
    hours = dim_weather.select(
        col("id").alias("hour_id"), lit(True).alias("has_weather")
    )
    routes = dim_route.select("route_id", lit(True).alias("has_route"))
    reason = when(isnull("has_weather"), NO_WEATHER).when(
        isnull("has_route"), UNKNOWN_ROUTE
    )
    weather_hour = clock.epoch_hour_to_timestamp(col("hour_id"))
    return (
        arrivals.withColumn("hour_id", clock.nearest_epoch_hour(col("actual_time")))
        .join(hours, "hour_id", "left")
        .join(routes, "route_id", "left")
        .select(
            *arrivals.columns,
            weather_hour.alias("weather_hour"),
            reason.alias("reason"),
        )
    )


def accepted_arrivals(validated_df: DataFrame) -> DataFrame:
    """Return the arrivals that passed validation and become facts."""
    return validated_df.filter(isnull("reason")).select(*ARRIVALS)


def rejected_arrivals(validated_df: DataFrame) -> DataFrame:
    """Return the arrivals rejected for missing weather or an unknown route."""
    return validated_df.filter(isnotnull("reason")).select(*REJECTED_ARRIVALS)
