"""Parse raw JSON documents (rows of ``path`` and ``body``) into typed rows.

Only the aggregation in :func:`archive_stats` shuffles, so the other functions work for both batch
and streaming loads.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    octet_length,
    posexplode,
    size,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from stopclock.functions import clock
from stopclock.functions.text import parent_folder, to_double, to_rounded_int
from stopclock.schemas import Schema
from stopclock.settings import DEFAULTS, Settings

# Leaf fields are read as strings and cast later, so a type mismatch nulls one value, not the row.
_VEHICLE_SCHEMA = """struct<
    vehicleId: string, tripId: string, routeId: string,
    location: struct<lat: string, lon: string>, bearing: string, speed: string,
    licensePlate: string, label: string, model: string, status: string, serviceDate: string>"""
_WEATHER_READING_SCHEMA = """struct<
    main: struct<temp: string, pressure: string, humidity: string>,
    wind: struct<speed: string, deg: string>,
    clouds: struct<all: string>,
    weather: array<struct<main: string, description: string>>,
    rain: map<string, string>>"""
_MINIMAL_VEHICLE_SCHEMA = "struct<vehicleId: string>"

# Randomly generated to avoid collisions with file contents.
_SENTINEL_TOKEN = secrets.token_hex(8)

_BYTES_PER_MIB = 1024 * 1024


def _vehicle_list_schema(vehicle_schema: str) -> str:
    return f"struct<data: struct<list: array<{vehicle_schema}>>, list: array<{vehicle_schema}>>"


def _is_snapshot() -> Column:
    return col("path").endswith(".json")


def _pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown past ``value``, which would recompute it for every filter."""
    return explode(array(value))


def _nested_json_sql(json_expr: str, data_type: DataType) -> str:
    """Build SQL that parses JSON level by level, so a schema mismatch nulls only that field."""
    if isinstance(data_type, ArrayType):
        element_sql = _nested_json_sql("item", data_type.elementType)
        return (
            f"transform(from_json({json_expr}, 'array<string>'), item -> {element_sql})"
        )
    if isinstance(data_type, StructType):
        field_exprs = (
            f"'{f.name}', " + _nested_json_sql(f"o['{f.name}']", f.dataType)
            for f in data_type
        )
        struct_sql = f"if(o IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
        return f"transform(array(from_json({json_expr}, 'map<string, string>')), o -> {struct_sql})[0]"
    return (
        f"from_json({json_expr}, '{data_type.simpleString()}')"
        if isinstance(data_type, MapType)
        else json_expr
    )


def _parse_documents(documents: DataFrame, data_schema: str | None = None) -> DataFrame:
    """Parse each JSON file into ``document`` and extract its raw timestamp as ``stamp``.

    ``document`` is null unless the body is exactly one complete object. Spark stops reading after
    the first JSON value, so the body is wrapped in two sentinels, which keep their positions only
    if the document is complete.

    ``from_json`` marks both syntax errors and schema mismatches as corrupt records. Those few files
    get a syntax-only check, and the valid ones are reparsed as variants, where a mismatched field
    does not affect the others. Variants reject duplicate keys, so files that also have those fall
    back to level-by-level parsing.
    """
    sentinel = f'{{"seal":"{_SENTINEL_TOKEN}"}}'
    wrapped_json = concat(
        lit(f'{{"content":[{sentinel},'), "body", lit(f',{sentinel}],"complete":true}}')
    )
    data_field = f", data: {data_schema}" if data_schema else ""
    content_schema = (
        f"array<struct<seal: string, metadata: struct<timestamp: string>{data_field}>>"
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flagged"}
    wrapper_schema = f"content {content_schema}, complete boolean, flagged string"
    is_valid_json = from_json(wrapped_json, "complete boolean", options)["complete"]
    parsed_as_variant = try_variant_get(
        try_parse_json(wrapped_json), "$.content", content_schema
    )
    content_sql = f"concat('[{sentinel},', body, ',{sentinel}]')"
    parsed_by_level = expr(
        _nested_json_sql(content_sql, DataType.fromDDL(content_schema))
    )
    content = when(
        col("parsed.complete") & isnull("parsed.flagged"), col("parsed.content")
    ).when(is_valid_json, coalesce(parsed_as_variant, parsed_by_level))
    has_sentinels = (get("content", 0)["seal"] == _SENTINEL_TOKEN) & (
        get("content", 2)["seal"] == _SENTINEL_TOKEN
    )
    document = when(has_sentinels, get("content", 1))
    return (
        documents.filter(_is_snapshot())
        .withColumn("parsed", from_json(wrapped_json, wrapper_schema, options))
        .withColumn("content", content)
        .select("path", "body", _pushdown_barrier(document).alias("document"))
        .withColumn("stamp", col("document.metadata.timestamp"))
    )


def _open(
    documents: DataFrame, data_schema: str | None, settings: Settings
) -> DataFrame:
    """Parse each JSON file into ``data``, ``stamp``, ``timestamp`` and any rejection ``reason``."""
    has_bad_timestamp = isnotnull("stamp") & isnull("timestamp")
    reason = when(isnull("document"), "unreadable").when(
        has_bad_timestamp, "bad_timestamp"
    )
    return (
        _parse_documents(documents, data_schema)
        .withColumn(
            "timestamp",
            _pushdown_barrier(clock.parse_local_time(col("stamp"), settings.zone)),
        )
        .select(
            "path", "body", "document.*", "stamp", "timestamp", reason.alias("reason")
        )
    )


def _parse_vehicle_documents(
    documents: DataFrame, vehicle_schema: str, settings: Settings
) -> DataFrame:
    parsed_documents = _open(documents, _vehicle_list_schema(vehicle_schema), settings)
    parsed_documents = parsed_documents.withColumn(
        "vehicles", coalesce("data.data.list", "data.list")
    )
    no_list_reason = when(isnull("vehicles"), "no_list")
    return parsed_documents.withColumn("reason", coalesce("reason", no_list_reason))


def _select_rejected_files(parsed_documents: DataFrame, archive: str) -> DataFrame:
    rejected_documents = parsed_documents.filter(isnotnull("reason"))
    return rejected_documents.select(
        lit(archive).alias("archive"), "path", "reason", "body"
    )


def stage_vehicles(documents: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode each valid file's vehicle list into one row per ``position``, with the poll time."""
    valid_documents = _parse_vehicle_documents(
        documents, _VEHICLE_SCHEMA, settings
    ).filter(isnull("reason"))
    vehicles = valid_documents.select(
        "path", "timestamp", posexplode("vehicles").alias("position", "v")
    )
    return vehicles.select(
        "path",
        "position",
        col("v.vehicleId").alias("vehicle_id"),
        col("v.tripId").alias("trip_id"),
        col("v.routeId").alias("route_id"),
        to_double(col("v.location.lat")).alias("lat"),
        to_double(col("v.location.lon")).alias("lon"),
        to_rounded_int(col("v.bearing")).alias("bearing"),
        to_double(col("v.speed")).alias("speed"),
        col("v.licensePlate").alias("license_plate"),
        "v.label",
        "v.model",
        "v.status",
        "timestamp",
        clock.compact_date(col("v.serviceDate")).alias("service_date"),
    )


def stage_weather(documents: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per valid weather file, with the timestamp of the corresponding poll.

    The API omits ``rain`` in dry hours, so a missing value defaults to 0. Explicit nulls are kept.
    """
    valid_documents = _open(documents, _WEATHER_READING_SCHEMA, settings).filter(
        isnull("reason")
    )
    rain = col("data.rain")
    condition = get("data.weather", 0)
    return valid_documents.select(
        "path",
        "timestamp",
        to_double(col("data.main.temp")).alias("temp"),
        to_rounded_int(col("data.main.pressure")).alias("pressure"),
        to_rounded_int(col("data.main.humidity")).alias("humidity"),
        to_double(col("data.wind.speed")).alias("wind_speed"),
        to_rounded_int(col("data.wind.deg")).alias("wind_deg"),
        when(map_contains_key(rain, "1h"), to_double(rain["1h"]))
        .otherwise(0.0)
        .alias("rain"),
        to_rounded_int(col("data.clouds.all")).alias("cloudiness"),
        condition["main"].alias("weather_main"),
        condition["description"].alias("weather_description"),
    )


def rejected_vehicle_files(
    documents: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vehicle files rejected as ``unreadable``, ``bad_timestamp`` or ``no_list``."""
    return _select_rejected_files(
        _parse_vehicle_documents(documents, _MINIMAL_VEHICLE_SCHEMA, settings),
        "vehicles",
    )


def rejected_weather_files(
    documents: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weather files rejected as ``unreadable`` or ``bad_timestamp``."""
    return _select_rejected_files(_open(documents, None, settings), "weather")


def rejected_files(
    vehicle_documents: DataFrame,
    weather_documents: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the rejected files from both archives, with their content and rejection reason."""
    rejected_vehicles = rejected_vehicle_files(vehicle_documents, settings)
    return rejected_vehicles.unionByName(
        rejected_weather_files(weather_documents, settings)
    )


@dataclass(frozen=True)
class SnapshotKind:
    """Defines how an archive is split into staged rows and rejected files.

    ``origin`` is the schema of the lineage columns that trace a staged row to its source.
    """

    table: str
    origin: Schema
    stage: Callable[[DataFrame, Settings], DataFrame]
    rejected: Callable[[DataFrame, Settings], DataFrame]


VEHICLES = SnapshotKind(
    "stg_vehicles",
    {"path": "string", "position": "int"},
    stage_vehicles,
    rejected_vehicle_files,
)
WEATHER = SnapshotKind(
    "stg_weather", {"path": "string"}, stage_weather, rejected_weather_files
)


def vehicles_per_snapshot(
    documents: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the size and JSON path of each valid file's vehicle list."""
    valid_documents = _parse_vehicle_documents(
        documents, _MINIMAL_VEHICLE_SCHEMA, settings
    ).filter(isnull("reason"))
    list_path = when(isnotnull("data.data.list"), "data.data.list").otherwise(
        "data.list"
    )
    vehicle_count = size("vehicles").cast("bigint").alias("vehicles")
    return valid_documents.select(
        "path", "timestamp", list_path.alias("list_at"), vehicle_count
    )


def snapshot_index(documents: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each file's poll time and the bounds of its local day in epoch seconds.

    Skips files that are unreadable or lack a valid timestamp. ``stamp`` is the raw timestamp text.
    """

    def to_epoch_seconds(seconds_after_midnight: int) -> Column:
        local_time = clock.add_seconds_to_date(
            col("local_date"), lit(seconds_after_midnight)
        )
        return unix_seconds(clock.to_instant(local_time, settings.zone))

    return (
        _parse_documents(documents)
        .select("path", "stamp")
        .withColumn(
            "instant",
            _pushdown_barrier(clock.parse_instant(col("stamp"), settings.zone)),
        )
        .filter(isnotnull("instant"))
        .withColumn("timestamp", clock.to_local_time(col("instant"), settings.zone))
        .withColumn("local_date", col("timestamp").cast("date"))
        .withColumns(
            {
                "epoch_seconds": unix_seconds("instant"),
                "day_start_epoch": to_epoch_seconds(0),
                "day_end_epoch": to_epoch_seconds(24 * 3600 - 1),
            }
        )
        .drop("instant")
    )


def archive_stats(documents: DataFrame) -> DataFrame:
    """Return one row with the JSON file count, their total size and the number of date folders."""
    folder_stats = documents.groupBy(parent_folder(col("path")).alias("folder")).agg(
        count_if(_is_snapshot()).alias("files"),
        F.sum(when(_is_snapshot(), octet_length("body"))).alias("bytes"),
    )
    total_bytes = coalesce(F.sum("bytes"), lit(0))
    return folder_stats.agg(
        coalesce(F.sum("files"), lit(0)).alias("total_files"),
        total_bytes.alias("total_bytes"),
        bround(total_bytes / _BYTES_PER_MIB, 2).alias("total_size_mb"),
        count("folder").alias("days_collected"),
    )
