"""Queries for the dimension tables and their incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from stopclock.functions.clock import timestamp_ntz_lit
from stopclock.operators import dimensions
from stopclock.operators.snapshots import stage_vehicles
from stopclock.runtime.scratch import materialize
from stopclock.runtime.session import run_concurrently
from stopclock.sources.dataset import Dataset, create_scratch_warehouse
from stopclock.sources.tables import UpsertAudit

# Default cutoff for the first load in queries that replay two loads.
FIRST_LOAD = datetime(2025, 10, 20)


def filter_before(
    df: DataFrame, cutoff: datetime, column: str = "created_at"
) -> DataFrame:
    """Return the rows where ``column`` is earlier than ``cutoff``."""
    return df.filter(col(column) < timestamp_ntz_lit(cutoff))


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged weather, deduplicated to one row per hour."""
    return dimensions.dim_weather(Dataset(spark, data_dir)["stg_weather"]).drop("id")


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported model, label and license plate for each vehicle."""
    return dimensions.dim_vehicle(Dataset(spark, data_dir)["stg_vehicles"]).drop("id")


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's name and transport mode."""
    dataset = Dataset(spark, data_dir)
    return dimensions.dim_route(dataset["stg_gtfs_routes"], dataset["gtfs_feeds"])


def dim_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's name, coordinates and location type."""
    dataset = Dataset(spark, data_dir)
    return dimensions.dim_stop(dataset["stg_gtfs_stops"], dataset["gtfs_feeds"])


def merge_dim_weather(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Reload with the weather staged since ``first_load``; return each hour's upsert action."""
    weather = Dataset(spark, data_dir)["stg_weather"]
    warehouse = create_scratch_warehouse(spark)
    warehouse.upsert_weather(dimensions.dim_weather(filter_before(weather, first_load)))
    audit = UpsertAudit(warehouse.dim_weather)
    warehouse.upsert_weather(dimensions.dim_weather(weather))
    return audit.rows().drop("id")


def merge_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vehicles from newly collected snapshots; return each vehicle's upsert action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    vehicle_reports = stage_vehicles(dataset["vehicle_snapshots"]).select(
        dimensions.VEHICLE_REPORT
    )
    incoming_vehicles, _ = run_concurrently(
        spark,
        lambda: materialize(dimensions.dim_vehicle(materialize(vehicle_reports))),
        lambda: warehouse.upsert_vehicles(
            dimensions.dim_vehicle(dataset["stg_vehicles"])
        ),
    )
    audit = UpsertAudit(warehouse.dim_vehicle)
    warehouse.upsert_vehicles(incoming_vehicles)
    return audit.rows().drop("id")


def surrogate_keys(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Compare vehicle and weather surrogate keys after a load at ``first_load`` and a full load."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def upsert_and_get_keys(positions: DataFrame, weather: DataFrame) -> DataFrame:
        run_concurrently(
            spark,
            lambda: warehouse.upsert_vehicles(dimensions.dim_vehicle(positions)),
            lambda: warehouse.upsert_weather(dimensions.dim_weather(weather)),
        )
        vehicle_keys = warehouse.dim_vehicle.read().selectExpr(
            "'vehicle'", "vehicle_id", "id"
        )
        weather_keys = warehouse.dim_weather.read().selectExpr(
            "'weather'", "string(timestamp)", "id"
        )
        return vehicle_keys.union(weather_keys).toDF("entity", "natural_key", "id")

    staged_dfs = dataset["stg_vehicles"], dataset["stg_weather"]
    initial_keys = materialize(
        upsert_and_get_keys(*(filter_before(df, first_load) for df in staged_dfs))
    )
    return (
        upsert_and_get_keys(*staged_dfs)
        .join(
            initial_keys.withColumnRenamed("id", "first_id"),
            ["entity", "natural_key"],
            "left",
        )
        .withColumn("in_first_load", isnotnull("first_id"))
        .select("entity", "natural_key", "in_first_load", "first_id", "id")
    )
