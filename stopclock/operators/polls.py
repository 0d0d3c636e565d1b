"""Wrap vehicle poll payloads as archive documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    struct,
    substring_index,
    translate,
    weekday,
    when,
)

from stopclock.functions import clock
from stopclock.functions.text import parent_folder
from stopclock.settings import DEFAULTS, Settings

_ENVELOPE_SCHEMA = """
    metadata struct<timestamp: string, collection_interval_minutes: int,
                    day_type: string, hour: int>,
    data struct<data: struct<list: array<struct<vehicleId: string>>>,
                list: array<struct<vehicleId: string>>>"""


def poll_metadata(polled_at: Column, settings: Settings = DEFAULTS) -> Column:
    """Build a poll's metadata struct: timestamp, polling interval, day type and hour."""
    hour = F.hour(polled_at)
    start_hour, end_hour = settings.office_hours
    is_weekend = weekday(polled_at.cast("date")).isin(list(settings.polling_weekend))
    interval = when(
        ~is_weekend & (hour >= start_hour) & (hour < end_hour),
        settings.office_interval_minutes,
    ).otherwise(settings.usual_interval_minutes)
    return struct(
        clock.format_iso_timestamp(polled_at).alias("timestamp"),
        interval.alias("collection_interval_minutes"),
        when(is_weekend, "weekend").otherwise("weekday").alias("day_type"),
        hour.alias("hour"),
    )


def build_poll_documents(polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert rows of ``polled_at`` and ``payload`` (JSON text) into archive documents.

    The path is ``YYYY-MM-DD/vehicles_HH-MM-SS.json``, with any fractional seconds before the
    extension, so that polls within the same second get distinct paths. Failed polls have no
    payload and are dropped.
    """
    timestamp_str = col("polled_at").cast("string")
    path = concat(
        substring_index(timestamp_str, " ", 1),
        lit("/vehicles_"),
        translate(substring_index(timestamp_str, " ", -1), ":", "-"),
        lit(".json"),
    )
    return polls.dropna(subset=["polled_at", "payload"]).select(
        path.alias("path"),
        poll_metadata(col("polled_at"), settings).alias("metadata"),
        col("payload").alias("data"),
    )


def build_poll_log(documents: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per archived document with its location, poll metadata and vehicle count."""
    parsed = documents.select("path", from_json("body", _ENVELOPE_SCHEMA).alias("poll"))
    file_name = substring_index("path", "/", -1)
    vehicles = coalesce("poll.data.data.list", "poll.data.list")
    return parsed.select(
        clock.parse_local_time(col("poll.metadata.timestamp"), settings.zone).alias(
            "polled_at"
        ),
        parent_folder(col("path")).alias("folder"),
        substring_index(file_name, ".", 1).alias("snapshot_name"),
        "poll.metadata.hour",
        "poll.metadata.day_type",
        "poll.metadata.collection_interval_minutes",
        array_size(vehicles).cast("bigint").alias("vehicles"),
    )
