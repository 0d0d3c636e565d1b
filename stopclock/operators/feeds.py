"""Parse the lines of GTFS timetable files into typed tables and a feed version registry.

Each file is parsed using its own header. Headers are reduced to one row of column indices per file
and joined back to the lines, so a large file is still parsed by as many tasks as it has splits.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    struct,
    timestamp_add,
    transform,
    trim,
    when,
)

from stopclock.functions.clock import compact_date, timestamp_ntz_lit
from stopclock.functions.text import split_csv, to_double, unquote
from stopclock.operators.ranking import global_row_number
from stopclock.runtime.scratch import materialize
from stopclock.schemas import FEED_FILES, FEEDS, Schema

LOADED = "loaded"

_BYTE_ORDER_MARK = "\ufeff"
_FEED_INFO_SCHEMA: Schema = {
    "feed_version": "string",
    "feed_start_date": "string",
    "feed_end_date": "string",
}


def _filter_file_lines(lines: DataFrame, table_name: str) -> DataFrame:
    return lines.filter(col("file_name") == f"{table_name}.txt")


def _parse_headers(file_lines: DataFrame, schema: Schema) -> DataFrame:
    """Return each folder's header line number and schema column indices (-1 if missing)."""
    fields = split_csv(ltrim("header", lit(_BYTE_ORDER_MARK)))
    names = transform(fields, lambda field: trim(unquote(trim(field))))
    indices = transform(
        lit(list(schema)), lambda name: array_position("names", name) - 1
    )
    return (
        file_lines.groupBy("feed_dir")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("names", names)
        .select("feed_dir", "header_no", indices.cast("array<int>").alias("places"))
    )


def _cast_text(text: Column, data_type: str) -> Column:
    return to_double(text) if data_type == "double" else text.try_cast(data_type)


def _parse_records(
    file_lines: DataFrame, headers: DataFrame, schema: Schema
) -> DataFrame:
    return (
        file_lines.filter(col("line_text") != "")
        .join(headers, "feed_dir")
        .filter(col("line_no") > col("header_no"))
        .withColumn("cells", split_csv(col("line_text")))
        .withColumns(
            {name: get("cells", col("places")[i]) for i, name in enumerate(schema)}
        )
        .withColumns({name: unquote(col(name)) for name in schema})
        .withColumns(
            {name: _cast_text(col(name), dtype) for name, dtype in schema.items()}
        )
    )


def _classify_feed_folders(lines: DataFrame) -> DataFrame:
    info_lines = _filter_file_lines(lines, "feed_info")
    feed_info = (
        _parse_records(
            info_lines, _parse_headers(info_lines, _FEED_INFO_SCHEMA), _FEED_INFO_SCHEMA
        )
        .groupBy("feed_dir")
        .agg(min_by(struct(*_FEED_INFO_SCHEMA), "line_no").alias("first"))
        .select(
            "feed_dir",
            coalesce("first.feed_version", "feed_dir").alias("feed_version"),
            compact_date(col("first.feed_start_date")).alias("feed_start_date"),
            compact_date(col("first.feed_end_date")).alias("feed_end_date"),
        )
    )
    has_dates = isnotnull("feed_start_date") & isnotnull("feed_end_date")
    latest_dir = F.max(when(has_dates, col("feed_dir"))).over(
        Window.partitionBy("feed_version")
    )
    status = when(~has_dates, "bad_dates").when(col("feed_dir") == latest_dir, LOADED)
    return feed_info.withColumn("status", status.otherwise("superseded"))


def scan_feed_info(lines: DataFrame) -> DataFrame:
    """Read each folder's version and validity period from its first ``feed_info.txt`` record.

    ``status`` is ``no_info`` without such a record, ``bad_dates`` if a date cannot be parsed,
    ``superseded`` if a later folder has the same version, and otherwise ``loaded``. A missing
    version defaults to the folder name.
    """
    folders = lines.select("feed_dir").distinct()
    classified = folders.join(_classify_feed_folders(lines), "feed_dir", "left")
    return classified.select("feed_dir", "status", *_FEED_INFO_SCHEMA).fillna(
        "no_info", ["status"]
    )


def loaded_folders(lines: DataFrame) -> DataFrame:
    """Return the folders :func:`scan_feed_info` marks ``loaded``, with version and validity."""
    return _classify_feed_folders(lines).filter(col("status") == LOADED).drop("status")


def parse_feed_table(
    lines: DataFrame, table_name: str, folders: DataFrame, tag: str
) -> DataFrame:
    """Parse ``<table_name>.txt`` from the given folders into one typed table.

    The ``tag`` column of ``folders`` comes first. Missing columns, empty fields and unparseable
    numbers become null. Text is preserved exactly, and no record is dropped.
    """
    schema = FEED_FILES[table_name]
    file_lines = _filter_file_lines(lines, table_name)
    headers = _parse_headers(file_lines, schema).join(
        folders.select("feed_dir", tag), "feed_dir"
    )
    return _parse_records(file_lines, materialize(headers), schema).select(tag, *schema)


def build_registry_entries(
    folders: DataFrame, registry: DataFrame, now: datetime, max_reserved_id: int = 0
) -> DataFrame:
    """Build the registry rows for the loaded ``folders``, including their ``feed_dir``.

    An existing version keeps its id; a new one gets an id above all registered ids and
    ``max_reserved_id``. Load times are one microsecond apart in folder order, and later than all
    stored ones, because the latest load takes precedence wherever feeds overlap.
    """
    max_id, last_loaded_at = registry.agg(F.max("id"), F.max("loaded_at")).first()
    new_id_offset = count_if(isnull("id")).over(Window.orderBy("feed_dir"))
    base_time = timestamp_ntz_lit(max(now, last_loaded_at or now))
    return (
        folders.join(registry.select("feed_version", "id"), "feed_version", "left")
        .withColumns(
            {
                "id": coalesce("id", new_id_offset + max(max_id or 0, max_reserved_id)),
                "loaded_at": timestamp_add(
                    "MICROSECOND", global_row_number("feed_dir"), base_time
                ),
            }
        )
        .select(*FEEDS, "feed_dir")
    )


def with_load_rank(registry: DataFrame) -> DataFrame:
    """Add a 1-based ``load_rank``, oldest load first. The registry has one row per version."""
    return registry.withColumn("load_rank", global_row_number("loaded_at", "id"))
