"""Explicit schemas for all inputs and tables. Readers never infer types, so IDs stay strings."""

from __future__ import annotations

# Maps column names to Spark SQL types, in table order.
Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Raw inputs

POLLS: Schema = {"polled_at": "timestamp_ntz", "payload": "string"}

DOCUMENTS: Schema = {"path": "string", "body": "string"}

FEED_LINES: Schema = {
    "feed_dir": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

WEATHER_READING = """struct<
    dt: bigint,
    main: struct<temp: double, pressure: double, humidity: double>,
    wind: struct<speed: double, deg: double>,
    clouds: struct<all: double>,
    weather: array<struct<main: string, description: string>>,
    rain: string>"""

WEATHER_HISTORY: Schema = {
    "weather_date": "date",
    "readings": f"array<{WEATHER_READING}>",
}

# Staging

FEEDS: Schema = {
    "id": "bigint",
    "feed_version": "string",
    "feed_start_date": "date",
    "feed_end_date": "date",
    "loaded_at": "timestamp_ntz",
}

# Columns loaded from each GTFS file, keyed by file name without the extension.
FEED_FILES: dict[str, Schema] = {
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
        "route_color": "string",
        "route_text_color": "string",
        "route_desc": "string",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "location_type": "int",
        "parent_station": "string",
        "wheelchair_boarding": "int",
    },
    "trips": {
        "route_id": "string",
        "service_id": "string",
        "trip_id": "string",
        "trip_headsign": "string",
        "direction_id": "int",
        "block_id": "string",
        "shape_id": "string",
        "wheelchair_accessible": "int",
        "bikes_allowed": "int",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "pickup_type": "int",
        "drop_off_type": "int",
        "shape_dist_traveled": "double",
    },
}

POSITIONS: Schema = {
    "vehicle_id": "string",
    "trip_id": "string",
    "route_id": "string",
    "lat": "double",
    "lon": "double",
    "bearing": "int",
    "speed": "double",
    "license_plate": "string",
    "label": "string",
    "model": "string",
    "status": "string",
    "timestamp": "timestamp_ntz",
    "service_date": "date",
}

WEATHER: Schema = {
    "timestamp": "timestamp_ntz",
    "temp": "double",
    "pressure": "int",
    "humidity": "int",
    "wind_speed": "double",
    "wind_deg": "int",
    "rain": "double",
    "cloudiness": "int",
    "weather_main": "string",
    "weather_description": "string",
}

STAGING: dict[str, Schema] = {
    "stg_vehicles": {**POSITIONS, "created_at": "timestamp_ntz"},
    "stg_weather": {**WEATHER, "created_at": "timestamp_ntz"},
    "gtfs_feeds": FEEDS,
    **{
        f"stg_gtfs_{name}": {"feed_id": "bigint", **fields}
        for name, fields in FEED_FILES.items()
    },
}

REJECTED_SNAPSHOTS: Schema = {
    "archive": "string",
    "path": "string",
    "reason": "string",
    "body": "string",
}

# Warehouse

DIM_TIME: Schema = {
    "id": "bigint",
    "timestamp": "timestamp_ntz",
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
    "minute": "int",
    "weekday": "int",
    "is_weekend": "boolean",
    "date_iso": "date",
}

DIM_WEATHER: Schema = {
    "id": "bigint",
    "timestamp": "timestamp_ntz",
    "temp": "double",
    "rain": "double",
    "wind_speed": "double",
    "condition": "string",
    "humidity": "int",
    "cloudiness": "int",
}

DIM_VEHICLE: Schema = {
    "id": "bigint",
    "vehicle_id": "string",
    "model": "string",
    "label": "string",
    "license_plate": "string",
}

DIM_ROUTE: Schema = {"route_id": "string", "short_name": "string", "type": "string"}

DIM_STOP: Schema = {
    "stop_id": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "location_type": "string",
}

# Natural key of arrivals and facts: one scheduled visit of a trip to a stop.
ARRIVAL_KEY = ["trip_id", "stop_id", "scheduled_time"]

ARRIVALS: Schema = {
    "trip_id": "string",
    "stop_id": "string",
    "scheduled_time": "timestamp_ntz",
    "route_id": "string",
    "vehicle_id": "string",
    "actual_time": "timestamp_ntz",
    "delay_seconds": "int",
    "lat": "double",
    "lon": "double",
    "status": "string",
}

FACT_HISTORY: Schema = {"id": "bigint", **ARRIVALS}

# The vehicle's natural key is stored alongside its surrogate key, so historical facts retain
# vehicles that are missing from the dimension.
FACTS: Schema = {
    **FACT_HISTORY,
    "time_id": "bigint",
    "weather_id": "bigint",
    "vehicle_key": "bigint",
    "scheduled_date": "date",
}

REJECTED_ARRIVALS: Schema = {
    "trip_id": "string",
    "stop_id": "string",
    "scheduled_time": "timestamp_ntz",
    "route_id": "string",
    "actual_time": "timestamp_ntz",
    "delay_seconds": "int",
    "weather_hour": "timestamp_ntz",
    "reason": "string",
}

# Mart

MART: Schema = {
    "event_id": "bigint",
    "delay_seconds": "int",
    "status": "string",
    "lat": "double",
    "lon": "double",
    "scheduled_time": "timestamp_ntz",
    "actual_time": "timestamp_ntz",
    "date_iso": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
    "minute": "int",
    "weekday": "int",
    "is_weekend": "boolean",
    "part_of_day": "string",
    "temp": "double",
    "rain": "double",
    "wind_speed": "double",
    "condition": "string",
    "cloudiness": "int",
    "humidity": "int",
    "weather_category": "string",
    "route_id": "string",
    "route_name": "string",
    "route_type": "string",
    "stop_id": "string",
    "stop_name": "string",
    "stop_type": "string",
    "vehicle_natural_id": "string",
    "vehicle_model": "string",
    "vehicle_label": "string",
    "license_plate": "string",
}

# Mart columns used by the delay analysis.
ANALYSIS_COLUMNS = [
    "delay_seconds",
    "scheduled_time",
    "actual_time",
    "date_iso",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "weekday",
    "is_weekend",
    "part_of_day",
    "temp",
    "rain",
    "wind_speed",
    "humidity",
    "cloudiness",
    "weather_category",
    "route_id",
    "route_name",
    "route_type",
    "stop_id",
    "vehicle_natural_id",
]
