"""Build the five dimensions of the star schema and the foreign keys that reference them.

Surrogate ids are derived from the natural key: epoch minutes or hours, or a hash of the vehicle id.
They are therefore stable across loads, and a fact's foreign keys can be computed without a join.
"""

from __future__ import annotations

from calendar import isleap
from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    raise_error,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)

from stopclock.functions import clock
from stopclock.functions.labels import location_type_label, route_type_label
from stopclock.operators.ranking import first_per_key, timestamp_desc_key
from stopclock.schemas import ARRIVAL_KEY, DIM_TIME, DIM_VEHICLE, DIM_WEATHER
from stopclock.settings import DEFAULTS, Settings

VEHICLE_ATTRIBUTES = ["model", "label", "license_plate"]
VEHICLE_REPORT = ["vehicle_id", "timestamp", *VEHICLE_ATTRIBUTES]

# Sort order for ranking the staged readings of one hour; the first is used for that hour.
READING_ORDER = [
    "timestamp",
    "temp",
    "rain",
    "wind_speed",
    "weather_main",
    "humidity",
    "cloudiness",
]

# Number of hash buckets, which caps the rows broadcast in _prune_outdated_reports.
_VEHICLE_SLOTS = 1 << 20

# Bit layout of a fact id after the leading 1 bit: date, natural key hash, tie-breaker.
_DAY_BITS, _HASH_BITS, _TIE_BITS = 22, 36, 4


def in_calendar(timestamp: Column, settings: Settings = DEFAULTS) -> Column:
    """Check whether ``timestamp`` is within the configured years, if any. Null for null input."""
    start = datetime.min.replace(year=settings.start_year or MINYEAR)
    end = datetime.max.replace(year=settings.end_year or MAXYEAR)
    return timestamp.between(
        clock.timestamp_ntz_lit(start), clock.timestamp_ntz_lit(end)
    )


def minutes_of(year: int) -> range:
    """Return the minute ids of a year: 1,440 per day, regardless of daylight saving time."""
    first_minute = (datetime(year, 1, 1) - clock.EPOCH) // timedelta(minutes=1)
    return range(first_minute, first_minute + (365 + isleap(year)) * 1440)


def build_time_dimension(ids: DataFrame) -> DataFrame:
    """Build time dimension rows from a DataFrame of minute ``id`` values."""
    minutes = ids.withColumn("timestamp", clock.epoch_minute_to_timestamp(col("id")))
    return minutes.withColumns(clock.calendar_fields(col("timestamp"))).select(
        *DIM_TIME
    )


def dim_time(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Build the time dimension, with one row per wall-clock minute of the given years."""
    ids = (
        spark.range(minutes.start, minutes.stop) for minutes in map(minutes_of, years)
    )
    return build_time_dimension(reduce(DataFrame.union, ids, spark.range(0).limit(0)))


def calendar_years(dim_weather: DataFrame, settings: Settings = DEFAULTS) -> list[int]:
    """Return the configured years, or else those with weather data, which every fact requires."""
    if settings.fixed_years:
        return list(settings.fixed_years)
    bounds = (
        clock.epoch_minute_to_timestamp(col("id") * 60 + offset) for offset in (-30, 30)
    )
    timestamps = dim_weather.select(explode(array(*bounds)).alias("moment"))
    in_range_df = timestamps.filter(in_calendar(col("moment"), settings))
    years = in_range_df.select(F.year(col("moment").cast("date"))).distinct()
    return sorted(row[0] for row in years.collect())


def earliest_readings(weather: DataFrame) -> DataFrame:
    """Group readings by nearest hour and return the earliest of each, with the hour's ``id``."""
    hour_id = clock.nearest_epoch_hour(col("timestamp"))
    readings = weather.filter(isnotnull("timestamp")).select(
        hour_id.alias("id"), *READING_ORDER
    )
    return first_per_key(readings, ["id"], READING_ORDER)


def dim_weather(weather: DataFrame) -> DataFrame:
    """Build the weather dimension from each hour's earliest staged reading, without averaging."""
    return (
        earliest_readings(weather)
        .withColumn("timestamp", clock.epoch_hour_to_timestamp(col("id")))
        .withColumnRenamed("weather_main", "condition")
        .select(*DIM_WEATHER)
    )


def vehicle_key(vehicle_id: Column) -> Column:
    """Return a vehicle's surrogate key, or null if ``vehicle_id`` is null."""
    return when(vehicle_id.isNotNull(), xxhash64(vehicle_id))


def _prune_outdated_reports(reports: DataFrame) -> DataFrame:
    """Drop rows that cannot be the latest for their vehicle, without sorting or shuffling them.

    Vehicles are hashed into a fixed number of buckets. A row is dropped if it is older than the
    latest row of every vehicle in its bucket, so collisions only make the filter less selective.
    """
    bucket = pmod(xxhash64("vehicle_id"), lit(_VEHICLE_SLOTS))
    reported_at = coalesce("timestamp", clock.timestamp_ntz_lit(datetime.min))
    latest_df = reports.groupBy("vehicle_id").agg(F.max(reported_at).alias("latest"))
    cutoffs = latest_df.groupBy(bucket.alias("slot")).agg(
        F.min("latest").alias("latest")
    )
    is_recent = (bucket == col("slot")) & (reported_at >= col("latest"))
    return reports.join(broadcast(cutoffs), is_recent, "left_semi")


def dim_vehicle(positions: DataFrame) -> DataFrame:
    """Build the vehicle dimension from each vehicle's latest row, even if its position is invalid."""
    reports = positions.filter(isnotnull("vehicle_id")).select(VEHICLE_REPORT)
    if not reports.isStreaming:
        reports = _prune_outdated_reports(reports)
    sort_keys = [timestamp_desc_key("timestamp"), *VEHICLE_ATTRIBUTES]
    latest_df = first_per_key(reports, ["vehicle_id"], sort_keys)
    return latest_df.withColumn("id", vehicle_key(col("vehicle_id"))).select(
        *DIM_VEHICLE
    )


def _select_from_latest_feed(
    rows: DataFrame, feeds: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    # Use a map lookup, since the planner estimates a join's size as the product of its input sizes.
    load_times = feeds.agg(
        map_from_entries(collect_list(struct("id", "loaded_at")))
    ).scalar()
    candidates = rows.select(
        "feed_id", key, *value_columns, load_times[col("feed_id")].alias("loaded_at")
    )
    candidates = candidates.dropna(subset=[key, "loaded_at"])
    sort_keys = [timestamp_desc_key("loaded_at"), "-feed_id", *value_columns]
    return first_per_key(candidates, [key], sort_keys)


def dim_route(routes: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build the route dimension from the most recently loaded feed that contains each route."""
    latest_df = _select_from_latest_feed(
        routes, feeds, "route_id", ["route_short_name", "route_type"]
    )
    return latest_df.select(
        "route_id",
        col("route_short_name").alias("short_name"),
        route_type_label(col("route_type")).alias("type"),
    )


def dim_stop(stops: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build the stop dimension from the most recently loaded feed that contains each stop."""
    value_columns = ["stop_name", "stop_lat", "stop_lon", "location_type"]
    return _select_from_latest_feed(stops, feeds, "stop_id", value_columns).select(
        "stop_id",
        col("stop_name").alias("name"),
        col("stop_lat").alias("lat"),
        col("stop_lon").alias("lon"),
        location_type_label(col("location_type")).alias("location_type"),
    )


def _dimension_keys(is_in_calendar: Column) -> dict[str, Column]:
    actual_time = col("actual_time")
    return {
        "time_id": when(is_in_calendar, clock.epoch_minute(actual_time)),
        "weather_id": clock.nearest_epoch_hour(actual_time),
        "vehicle_key": vehicle_key(col("vehicle_id")),
    }


def with_dimension_keys(
    arrivals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the time, weather and vehicle foreign keys and the ``scheduled_date`` partition column."""
    keys = _dimension_keys(in_calendar(col("actual_time"), settings))
    return arrivals.withColumns(
        keys | {"scheduled_date": col("scheduled_time").cast("date")}
    )


def _id_prefix() -> Column:
    """Return the leading bits shared by all ids generated for one scheduled date."""
    return pmod(unix_date("scheduled_date").cast("bigint"), 1 << _DAY_BITS) + (
        1 << _DAY_BITS
    )


def find_reserved_ids(facts: DataFrame) -> DataFrame:
    """Return the imported fact ids that :func:`with_fact_ids` could generate for another date."""
    prefix = shiftright("id", _HASH_BITS + _TIE_BITS)
    return facts.filter((prefix >= 1 << _DAY_BITS) & (prefix != _id_prefix())).select(
        "id"
    )


def with_fact_ids(facts: DataFrame, reserved_ids: DataFrame) -> DataFrame:
    """Generate missing ids from the natural key. Requires all facts for the affected dates.

    A hash alone would collide across billions of facts, so ids are prefixed with the date. The few
    facts that collide within a date are numbered in key order, after any existing ids. The job
    fails if the tie-breaker overflows or a new id is in ``reserved_ids``.

    Range partitioning also leaves the rows evenly distributed and clustered by date for writing.
    The hash and the keys from :func:`with_dimension_keys` compress poorly, so they are recomputed
    after that shuffle.
    """
    key_hash = pmod(xxhash64(*ARRIVAL_KEY), 1 << _HASH_BITS)
    bucket = coalesce(
        shiftright("id", _TIE_BITS), shiftleft(_id_prefix(), _HASH_BITS) + key_hash
    )
    bucket_window = Window.partitionBy("scheduled_date", "slot").orderBy(
        asc_nulls_last("id"), *ARRIVAL_KEY
    )
    last_used_id = coalesce(
        F.max("id").over(bucket_window), shiftleft("slot", _TIE_BITS) - 1
    )
    new_id = when(
        isnull("id"), last_used_id + count_if(isnull("id")).over(bucket_window)
    )
    has_conflict = isnotnull("borrowed") | (
        shiftright("new_id", _TIE_BITS) != col("slot")
    )
    conflict_error = raise_error(
        format_string("two facts would share the id %s", "new_id")
    )
    return (
        facts.withColumn("is_in_calendar", isnotnull("time_id"))
        .repartitionByRange("scheduled_date", bucket)
        .withColumn("slot", bucket)
        .withColumn("new_id", new_id)
        .join(reserved_ids.toDF("borrowed"), col("new_id") == col("borrowed"), "left")
        .withColumn(
            "id", when(has_conflict, conflict_error).otherwise(coalesce("id", "new_id"))
        )
        .withColumns(_dimension_keys(col("is_in_calendar")))
        .select(facts.columns)
    )
