"""Queries that parse, load and retire GTFS timetable feeds."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from stopclock.operators import dimensions, feeds
from stopclock.operators.merge import ACTION, INSERTED
from stopclock.plans import timetables as jobs
from stopclock.runtime.scratch import scratch_path
from stopclock.runtime.session import run_concurrently
from stopclock.schemas import FEED_FILES
from stopclock.sources.dataset import Dataset, create_scratch_warehouse
from stopclock.sources.layers import Staging
from stopclock.sources.tables import UpsertAudit

_VALIDITY_COLUMNS = ["feed_start_date", "feed_end_date"]


def scan_feed_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed folder's version, validity period and load status."""
    return feeds.scan_feed_info(Dataset(spark, data_dir)["feed_lines"])


def _conform_feed_file(data: Dataset, name: str) -> DataFrame:
    lines_df = data["feed_lines"]
    return feeds.parse_feed_table(
        lines_df, name, feeds.loaded_folders(lines_df), tag="feed_version"
    )


def conform_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the routes of all incoming feeds into one typed table."""
    return _conform_feed_file(Dataset(spark, data_dir), "routes")


def conform_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stops of all incoming feeds into one typed table."""
    return _conform_feed_file(Dataset(spark, data_dir), "stops")


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trips of all incoming feeds into one typed table."""
    return _conform_feed_file(Dataset(spark, data_dir), "trips")


def conform_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stop times of all incoming feeds into one typed table."""
    return _conform_feed_file(Dataset(spark, data_dir), "stop_times")


def _copy_staging(data: Dataset, files: Collection[str] = tuple(FEED_FILES)) -> Staging:
    """Create a writable copy of the feed registry and the staging tables for ``files``."""
    staging = Staging(data.spark, scratch_path(data.spark))
    tables = [staging.feeds, *(staging.feed_files[name] for name in files)]
    run_concurrently(
        data.spark, *(partial(table.replace, data[table.name]) for table in tables)
    )
    return staging


def merge_feed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming feed versions and return the registry with its new load ranks."""
    dataset = Dataset(spark, data_dir)
    staging = _copy_staging(dataset, files=())
    audit = UpsertAudit(staging.feeds)
    jobs.register_feeds(feeds.loaded_folders(dataset["feed_lines"]), staging)
    existing_id = when(col(ACTION) != INSERTED, col("id")).alias("kept_id")
    registry_df = feeds.with_load_rank(audit.rows())
    return registry_df.select(
        "feed_version", existing_id, *_VALIDITY_COLUMNS, "load_rank", ACTION
    )


def replace_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite reissued feeds in staging, insert new feeds and return the resulting trips."""
    dataset = Dataset(spark, data_dir)
    staging = _copy_staging(dataset)
    jobs.stage_feeds(dataset["feed_lines"], staging)
    versions_df = staging.feeds.read().selectExpr("id AS feed_id", "feed_version")
    trips_df = staging.feed_files["trips"].read().join(versions_df, "feed_id")
    return trips_df.select("feed_version", *FEED_FILES["trips"])


def load_timetables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timetable load end to end and return row counts for each registered feed."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    staging, _ = run_concurrently(
        spark,
        partial(_copy_staging, dataset),
        partial(jobs.refresh_network, dataset.timetables(), warehouse),
    )
    folders_df = jobs.load_timetables(dataset["feed_lines"], staging, warehouse)
    tagged_dfs = (
        table.read().select(col("feed_id").alias("id"), lit(name).alias("file"))
        for name, table in staging.feed_files.items()
    )
    count_exprs = (count_if(col("file") == name).alias(name) for name in FEED_FILES)
    return (
        staging.feeds.read()
        .join(
            folders_df.selectExpr("feed_version", "feed_dir AS source_dir"),
            "feed_version",
            "left",
        )
        .join(
            reduce(DataFrame.union, tagged_dfs).groupBy("id").agg(*count_exprs),
            "id",
            "left",
        )
        .select("feed_version", *_VALIDITY_COLUMNS, "source_dir", *FEED_FILES)
        .fillna(0)
    )


def merge_dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming routes into the dimension and return each route with its merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    staging, _ = run_concurrently(
        spark,
        partial(_stage_incoming_feeds, dataset, "routes"),
        lambda: warehouse.upsert_routes(dataset.dim_route()),
    )
    timetables = staging.timetables()
    audit = UpsertAudit(warehouse.dim_route)
    warehouse.upsert_routes(dimensions.dim_route(timetables.routes, timetables.feeds))
    return audit.rows()


def merge_dim_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming stops into the dimension and return each stop with its merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    staging, _ = run_concurrently(
        spark,
        partial(_stage_incoming_feeds, dataset, "stops"),
        lambda: warehouse.upsert_stops(dataset.dim_stop()),
    )
    timetables = staging.timetables()
    audit = UpsertAudit(warehouse.dim_stop)
    warehouse.upsert_stops(dimensions.dim_stop(timetables.stops, timetables.feeds))
    return audit.rows()


def _stage_incoming_feeds(data: Dataset, name: str) -> Staging:
    staging = _copy_staging(data, [name])
    jobs.stage_feeds(data["feed_lines"], staging, files=[name])
    return staging


def retire_feed(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 15)
) -> DataFrame:
    """Retire feeds that ended before ``cutoff`` and count removed and remaining rows per table."""
    dataset = Dataset(spark, data_dir)
    staging = _copy_staging(dataset)
    jobs.retire_feeds(staging, cutoff)
    summary_dfs = []
    for name, table in staging.timetable_tables().items():
        feed_id = col(table.partition_by or "id").alias("feed_left")
        combined_df = (
            dataset[name]
            .select(lit(None).alias("feed_left"))
            .union(table.read().select(feed_id))
        )
        summary_dfs.append(
            combined_df.agg(
                lit(name).alias("table_name"),
                (count_if(isnull("feed_left")) - count("feed_left")).alias(
                    "rows_removed"
                ),
                count("feed_left").alias("rows_left"),
                count_distinct("feed_left").alias("feeds_left"),
            )
        )
    return reduce(DataFrame.union, summary_dfs)
