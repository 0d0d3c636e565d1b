"""Queries that run the streaming jobs until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import dimensions, mart, snapshots
from stopclock.operators.weather import OUTCOME_COLUMNS
from stopclock.runtime.scratch import scratch_path
from stopclock.schemas import ARRIVALS
from stopclock.sources.dataset import Dataset, create_scratch_warehouse
from stopclock.sources.layers import Staging
from stopclock.streaming import aggregates, elt, facts
from stopclock.streaming import snapshots as landing
from stopclock.streaming.runner import Progress, await_all_queries


def _run_staging_stream(
    documents_df: DataFrame, kind: snapshots.SnapshotKind
) -> DataFrame:
    spark = documents_df.sparkSession
    staging = landing.StreamedStaging(spark, scratch_path(spark))
    await_all_queries(*staging.start(documents_df, kind, Progress(scratch_path(spark))))
    return staging.read(kind).drop("created_at")


def stream_stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vehicle snapshots into staging and return the staged rows."""
    return _run_staging_stream(
        Dataset(spark, data_dir).stream("vehicle_snapshots"), snapshots.VEHICLES
    )


def stream_stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather snapshots into staging and return the staged rows."""
    return _run_staging_stream(
        Dataset(spark, data_dir).stream("weather_snapshots"), snapshots.WEATHER
    )


def stream_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weather for streamed vehicle snapshots and return each snapshot's outcome."""
    dataset = Dataset(spark, data_dir)
    runner = Progress(scratch_path(spark))
    documents_df = dataset.stream("vehicle_snapshots")
    history_df = dataset["weather_history"]
    _, weather_archive = dataset.archives()
    outcomes = landing.backfill_outcomes(spark, scratch_path(spark))
    await_all_queries(
        landing.stream_weather_backfill(
            documents_df, weather_archive, history_df, outcomes, runner
        )
    )
    return outcomes.read().select(OUTCOME_COLUMNS)


def stream_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the vehicle dimension from the position stream and return the dimension."""
    warehouse = create_scratch_warehouse(spark)
    runner = Progress(scratch_path(spark))
    positions_df = Dataset(spark, data_dir).stream("stg_vehicles")
    await_all_queries(aggregates.stream_dim_vehicle(positions_df, warehouse, runner))
    return warehouse.dim_vehicle.read().drop("id")


def stream_dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weather dimension from the weather stream and return the dimension."""
    warehouse = create_scratch_warehouse(spark)
    runner = Progress(scratch_path(spark))
    weather_df = Dataset(spark, data_dir).stream("stg_weather")
    await_all_queries(aggregates.stream_dim_weather(weather_df, warehouse, runner))
    return warehouse.dim_weather.read().drop("id")


def stream_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fact table from the position and weather streams and return the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    runner = Progress(scratch_path(spark))
    positions_df = dataset.stream("stg_vehicles")
    weather_df = dataset.stream("stg_weather")
    await_all_queries(
        facts.stream_facts(
            positions_df, weather_df, dataset.timetables(), warehouse, runner
        )
    )
    return warehouse.facts.read().select(*ARRIVALS)


def stream_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ELT on the raw documents and return the facts with resolved keys."""
    dataset = Dataset(spark, data_dir)
    runner = Progress(scratch_path(spark))
    staging = Staging(spark, scratch_path(spark))
    warehouse = create_scratch_warehouse(spark)
    raw_streams = dataset.stream("vehicle_snapshots"), dataset.stream(
        "weather_snapshots"
    )
    elt.stream_elt(*raw_streams, staging, warehouse, runner, dataset.timetables())
    return warehouse.resolved_facts()


def stream_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard table from the fact stream and return the table."""
    dataset = Dataset(spark, data_dir)
    facts_df = dimensions.with_dimension_keys(
        dataset.stream("fact_history"), dataset.settings
    )
    events_df = mart.delay_events(facts_df, *dataset.lookups(), dataset.settings)
    dashboard = aggregates.delay_dashboard(spark, scratch_path(spark))
    await_all_queries(
        aggregates.stream_delay_report(
            events_df, dashboard, Progress(scratch_path(spark))
        )
    )
    return dashboard.read()
