"""Builders for small test DataFrames and documents."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.operators.arrivals import Timetables
from stopclock.runtime.session import create_empty_df
from stopclock.schemas import DOCUMENTS, FEED_LINES, STAGING, to_ddl


def parse_timestamp(text):
    """Parse ``MM-DD HH:MM[:SS]`` as a naive datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def parse_date(text):
    """Parse ``MM-DD`` as a date in 2025."""
    return date.fromisoformat(f"2025-{text}")


def table(spark, schema, rows):
    """Create a DataFrame from dicts or tuples of leading columns. Omitted columns are null."""
    if not rows:
        return create_empty_df(spark, schema)
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is named."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def evaluate(spark, column_fn, data_type, inputs):
    """Apply a column function to each input."""
    df = table(spark, {"input": data_type}, [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(col("input"))).collect()]


def vehicle_body(stamp, vehicles=()):
    return json.dumps(
        {"metadata": {"timestamp": stamp}, "data": {"data": {"list": vehicles}}}
    )


def weather_body(stamp, **reading):
    return json.dumps({"metadata": {"timestamp": stamp}, "data": reading}, indent=2)


def documents(spark, bodies):
    return table(spark, DOCUMENTS, list(bodies.items()))


def feed_lines(spark, files):
    """Create a DataFrame of lines from timetable files given as ``{"folder/file": text}``."""
    rows = [
        (*path.split("/"), line_number, line)
        for path, text in files.items()
        for line_number, line in enumerate(text.split("\n"), start=1)
    ]
    return table(spark, FEED_LINES, rows[::-1])


def write_files(root, files):
    for name, text in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def position(time, lat, trip="AG_day", **other):
    """Build a staged position at the same longitude as the stops in :func:`timetables`."""
    timestamp = parse_timestamp(time) if time else None
    defaults = {
        "vehicle_id": "AG_V1",
        "route_id": "AG_0050",
        "lon": 19.05,
        "timestamp": timestamp,
    }
    return defaults | {"trip_id": trip, "lat": lat} | other


def timetables(spark, stop_times=(("day", "08:00:00", "south"),), stops=None):
    """Build one feed covering 2025, with route ``0050`` and the given (trip, time, stop) rows."""
    stops = stops or [("south", 47.5, 19.05), ("north", 47.51, 19.05)]
    rows_by_table = {
        "gtfs_feeds": [
            (
                1,
                "a",
                parse_date("01-01"),
                parse_date("12-31"),
                parse_timestamp("01-01 00:00"),
            )
        ],
        "stg_gtfs_routes": [(1, "0050", None, "5", None, 3)],
        "stg_gtfs_stops": [(1, stop, stop, lat, lon) for stop, lat, lon in stops],
        "stg_gtfs_stop_times": [
            (1, trip, time, time, stop) for trip, time, stop in stop_times
        ],
    }
    return Timetables(
        *(table(spark, STAGING[name], rows_by_table[name]) for name in rows_by_table)
    )
