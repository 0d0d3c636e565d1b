"""Backfill missing weather data for vehicle snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_subtract,
    when,
)

from stopclock.settings import DEFAULTS, Settings

PRESENT = "present"
COLLECTED = "collected"
FAILED = "failed"
OUTCOME_COLUMNS = [
    "path",
    "weather_path",
    "status",
    "reading_dt",
    "gap_seconds",
    "temp",
]


def derive_weather_path() -> Column:
    """Derive the weather file path from the vehicle snapshot's ``path``."""
    return replace("path", lit("vehicles_"), lit("weather_"))


def _with_weather_path(snapshot_index: DataFrame) -> DataFrame:
    return snapshot_index.withColumn("weather_path", derive_weather_path())


def _select_weather_paths(weather_documents: DataFrame) -> DataFrame:
    return weather_documents.select(col("path").alias("weather_path"))


def snapshots_missing_weather(
    snapshot_index: DataFrame, weather_documents: DataFrame
) -> DataFrame:
    """Return indexed snapshots that have no weather file. A corrupt file counts as present."""
    unmatched_snapshots = _with_weather_path(snapshot_index).join(
        _select_weather_paths(weather_documents), "weather_path", "left_anti"
    )
    return unmatched_snapshots.select("path", "weather_path", "local_date")


def match_weather(
    snapshot_index: DataFrame,
    weather_documents: DataFrame,
    weather_history: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each indexed snapshot a weather status: present, collected or failed.

    A snapshot without a weather file is matched to the nearest ``reading`` on the same local day,
    within ``max_reading_gap_seconds``. Ties go to the first reading in the array.
    ``weather_history`` has one row per day and the lookup runs on that row's array, which avoids
    join fan-out and re-aggregation.
    """
    existing_paths = (
        _select_weather_paths(weather_documents)
        .distinct()
        .withColumn("is_present", lit(True))
    )
    daily_readings = weather_history.select(
        col("weather_date").alias("local_date"), "readings"
    )
    gaps = transform("readings.dt", lambda dt: F.abs(try_subtract(dt, "epoch_seconds")))
    min_gap = array_min("gaps")
    nearest_index = array_position("gaps", col("gap_seconds")).cast("int") - 1
    status = when(col("is_present"), PRESENT).when(isnotnull("gap_seconds"), COLLECTED)
    return (
        _with_weather_path(snapshot_index)
        .join(existing_paths, "weather_path", "left")
        .join(daily_readings, "local_date", "left")
        .withColumn("gaps", when(isnull("is_present"), gaps))
        .withColumn(
            "gap_seconds", when(min_gap <= settings.max_reading_gap_seconds, min_gap)
        )
        .withColumn("reading", get("readings", nearest_index))
        .select(
            "path",
            "weather_path",
            status.otherwise(FAILED).alias("status"),
            col("reading.dt").alias("reading_dt"),
            "gap_seconds",
            "reading.main.temp",
            "local_date",
            "stamp",
            "reading",
        )
    )


def weather_documents(outcomes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build an archive document per collected snapshot: timestamp, source and full reading."""
    metadata = struct(
        col("stamp").alias("timestamp"),
        lit(settings.weather_source).alias("source"),
        lit(settings.place).alias("location"),
        lit(settings.place_lat).alias("lat"),
        lit(settings.place_lon).alias("lon"),
    )
    reading = col("reading").withField("rain", try_parse_json("reading.rain"))
    return outcomes.filter(col("status") == COLLECTED).select(
        col("weather_path").alias("path"),
        metadata.alias("metadata"),
        to_json(reading).alias("data"),
    )


def status_counts() -> list[Column]:
    """Return one count aggregate per status, aliased to the status name."""
    statuses = (PRESENT, COLLECTED, FAILED)
    return [count_if(col("status") == status).alias(status) for status in statuses]


def backfill_summary(outcomes: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Count outcomes per local day and flag days with a timestamped reading in the history."""
    daily_counts = outcomes.groupBy("local_date").agg(
        count("*").alias("snapshots"),
        *status_counts(),
        F.max("gap_seconds").alias("max_gap_seconds"),
    )
    dates_with_readings = weather_history.filter(
        isnotnull(array_max("readings.dt"))
    ).select("weather_date")
    return daily_counts.join(
        dates_with_readings, col("local_date") == col("weather_date"), "left"
    ).select(
        "local_date",
        "snapshots",
        PRESENT,
        COLLECTED,
        FAILED,
        isnotnull("weather_date").alias("history_found"),
        "max_gap_seconds",
    )
