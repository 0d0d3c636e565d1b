"""CSV export of the mart, for tools that only support CSV."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stopclock.schemas import ANALYSIS_COLUMNS, MART
from stopclock.sources.tables import Table

# By default, Spark escapes quotes with backslashes, trims whitespace and truncates timestamps to
# milliseconds.
_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Values may contain line breaks, so files are not splittable and each must fit in one task.
    "maxRecordsPerFile": "250000",
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def mart_csv(spark: SparkSession, path: str) -> Table:
    """Return the CSV table at ``path``. Values round-trip, except empty strings read as null."""
    return Table(
        spark,
        path,
        MART,
        file_format="csv",
        read_options=_READ_OPTIONS,
        write_options=_WRITE_OPTIONS,
    )


def read_analysis_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read the analysis columns and the sampling key ``event_id`` from a CSV export.

    Empty strings are quoted on export. Overriding ``nullValue`` keeps them from being read as null.
    """
    export = replace(
        mart_csv(spark, path), read_options={**_READ_OPTIONS, "nullValue": "\uffff"}
    )
    return export.read().select("event_id", *ANALYSIS_COLUMNS)
