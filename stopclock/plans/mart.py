"""Serving layer for the warehouse: SQL views, the CSV export and the integrity check."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from stopclock.operators import integrity, mart
from stopclock.runtime.folders import Folder
from stopclock.schemas import to_ddl
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.layers import Staging, Warehouse
from stopclock.sources.mart_csv import mart_csv
from stopclock.sources.tables import Table

log = logging.getLogger(__name__)

MART_VIEW = "v_analytics_master"


def read_tables(staging: Staging, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all staging and warehouse tables into DataFrames keyed by table name."""
    return {
        name: table.read()
        for name, table in (staging.tables() | warehouse.tables()).items()
    }


def register_views(
    tables: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> None:
    """Register ``tables`` and the mart built on them as temporary views. Triggers no Spark job."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    spark = tables["fact_vehicle_event"].sparkSession
    mart_sql = mart.analytics_master_sql(settings)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {MART_VIEW} AS {mart_sql}")


def register_catalog(
    staging: Staging, warehouse: Warehouse, database: str = "stopclock"
) -> None:
    """Register the stored tables in the catalog as external tables, and the mart as a view.

    With a shared metastore, they are visible to all of its clients. Call again after loads that add
    or drop partitions. A managed table with the same name raises an error and is never replaced.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, table in (staging.tables() | warehouse.tables()).items():
        qualified_name = f"`{database}`.{name}"
        table_exists = spark.catalog.tableExists(qualified_name)
        if (
            table_exists
            and spark.catalog.getTable(qualified_name).tableType == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE {qualified_name}")
        folder = Folder(spark, table.path)
        folder.create()
        location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {qualified_name} ({to_ddl(table.schema)}) USING parquet {partition_clause} "
            f"LOCATION '{location}'"
        )
        if table.partition_by:
            spark.catalog.recoverPartitions(qualified_name)
    mart_sql = mart.analytics_master_sql(warehouse.settings, f"`{database}`.")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{MART_VIEW} AS {mart_sql}")


def export_mart_csv(mart_df: DataFrame, path: str) -> int:
    """Overwrite the CSV export at ``path`` with the full mart and return the row count."""
    row_count = mart_csv(mart_df.sparkSession, path).replace(mart_df)
    log.info("exported %d rows to %s", row_count, path)
    return row_count


def check_integrity(
    tables: Mapping[str, DataFrame], path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write keys that violate an integrity rule to ``path`` and return row counts per rule."""
    violations = integrity.find_violations(tables, settings)
    violations_table = Table(violations.sparkSession, path, integrity.VIOLATIONS_SCHEMA)
    violations_table.replace(violations)
    return integrity.violations_per_rule(violations_table.read())
