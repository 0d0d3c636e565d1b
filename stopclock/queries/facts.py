"""Queries that infer stop arrivals from vehicle positions and load the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, when

from stopclock.operators import arrivals, dimensions, funnel, mart, reports
from stopclock.operators.merge import ACTION, INSERTED
from stopclock.operators.snapshots import stage_weather
from stopclock.plans import elt
from stopclock.plans import warehouse as jobs
from stopclock.plans.mart import check_integrity
from stopclock.plans.weather import backfill_weather
from stopclock.queries.dimensions import FIRST_LOAD, filter_before
from stopclock.runtime.scratch import materialize, scratch_path
from stopclock.runtime.session import run_concurrently
from stopclock.schemas import ARRIVALS
from stopclock.sources.dataset import Dataset, create_scratch_warehouse
from stopclock.sources.layers import Staging
from stopclock.sources.tables import UpsertAudit


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged positions that are valid for timetable matching."""
    return arrivals.clean_observations(Dataset(spark, data_dir)["stg_vehicles"])


def _get_feed_coverage(dataset: Dataset) -> DataFrame:
    observations = arrivals.clean_observations(dataset["stg_vehicles"])
    return arrivals.feed_coverage(observations, dataset["gtfs_feeds"])


def resolve_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active feed version for each observed service date that has one."""
    return _get_feed_coverage(Dataset(spark, data_dir)).filter(isnotnull("feed_id"))


def uncovered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of valid positions that no feed covers."""
    return arrivals.uncovered_summary(_get_feed_coverage(Dataset(spark, data_dir)))


def unmatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed trips that are missing from the active timetable."""
    timetables = Dataset(spark, data_dir).timetables()
    return arrivals.unmatched_trips(clean_observations(spark, data_dir), timetables)


def stop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to the nearby stops on its trip, with the distance to each."""
    timetables = Dataset(spark, data_dir).timetables()
    return arrivals.find_stop_candidates(
        clean_observations(spark, data_dir), timetables
    ).drop("status")


def stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival time and delay of each trip at each stop."""
    timetables = Dataset(spark, data_dir).timetables()
    return arrivals.compute_stop_arrivals(
        clean_observations(spark, data_dir), timetables
    )


def _build_arrivals_and_lookups(dataset: Dataset) -> list[DataFrame]:
    inferred_arrivals, lookups = run_concurrently(
        dataset.spark,
        lambda: stop_arrivals(dataset.spark, dataset.root),
        dataset.lookups,
    )
    return [inferred_arrivals, *lookups]


def _screen_arrivals(dataset: Dataset) -> DataFrame:
    return arrivals.validate_arrivals(*_build_arrivals_and_lookups(dataset))


def rejected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine arrivals that fail validation, and return them with the rejection reason."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.set_aside(_screen_arrivals(Dataset(spark, data_dir)))
    return warehouse.rejected.read().drop("scheduled_date")


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage from staged positions to loaded facts."""
    dataset = Dataset(spark, data_dir)
    return funnel.compute_load_funnel(
        dataset["stg_vehicles"], dataset.timetables(), *dataset.lookups()
    )


def top_delayed_routes_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most delayed routes directly from positions, timetables and weather."""
    dataset = Dataset(spark, data_dir)
    inferred_arrivals, *lookups = _build_arrivals_and_lookups(dataset)
    facts = dimensions.with_dimension_keys(inferred_arrivals, dataset.settings)
    return reports.top_delayed_routes(
        mart.delay_events(facts, *lookups, dataset.settings)
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from staging, and return its facts with their keys resolved."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    jobs.build_warehouse(
        dataset["stg_vehicles"], dataset["stg_weather"], dataset.timetables(), warehouse
    )
    return warehouse.resolved_facts()


def run_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly ELT on the raw archives, and return the facts with their keys resolved."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    elt.run_elt(
        *dataset.archives(),
        Staging(spark, scratch_path(spark)),
        warehouse,
        dataset.timetables(),
    )
    return warehouse.resolved_facts()


def backfill_then_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weather, run the nightly ELT, and return daily fact counts and mean delay.

    ``admitted`` counts the facts that depend on backfilled weather.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    archives = dataset.archives()
    backfill_weather(*archives, dataset["weather_history"])
    elt.run_elt(
        *archives, Staging(spark, scratch_path(spark)), warehouse, dataset.timetables()
    )
    existing_weather = dimensions.dim_weather(
        stage_weather(dataset["weather_snapshots"])
    )
    existing_ids = materialize(
        existing_weather.selectExpr("id AS weather_id", "true AS was_known")
    )
    return (
        warehouse.facts.read()
        .join(existing_ids, "weather_id", "left")
        .groupBy("scheduled_date")
        .agg(
            count("*").alias("facts"),
            count_if(isnull("was_known")).alias("admitted"),
            avg("delay_seconds").alias("mean_delay"),
        )
    )


def merge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly inferred arrivals into the fact history; return each fact's upsert action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    accepted_arrivals, _ = run_concurrently(
        spark,
        lambda: materialize(arrivals.accepted_arrivals(_screen_arrivals(dataset))),
        lambda: warehouse.import_facts(dataset["fact_history"]),
    )
    audit = UpsertAudit(warehouse.facts)
    warehouse.upsert_facts(accepted_arrivals)
    existing_id = when(col(ACTION) != INSERTED, col("id")).alias("kept_id")
    return audit.rows().select(*ARRIVALS, existing_id, ACTION)


def reload_after_late_rows(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Reload with late-arriving positions and weather; return each fact's upsert action.

    Late-arriving rows are those staged at or after ``first_load``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    staged_dfs = [dataset["stg_vehicles"], dataset["stg_weather"]]
    initial_dfs = [filter_before(df, first_load) for df in staged_dfs]
    jobs.build_warehouse(*initial_dfs, dataset.timetables(), warehouse)
    audit = UpsertAudit(warehouse.facts)
    jobs.build_warehouse(*staged_dfs, dataset.timetables(), warehouse)
    return audit.rows().select(*ARRIVALS, ACTION)


def reload_after_new_feed(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Reload with the feeds loaded since ``first_load``; return each fact's upsert action.

    Facts with the action ``kept`` are stale.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    timetables = dataset.timetables()
    initial_timetables = timetables._replace(
        feeds=filter_before(timetables.feeds, first_load, "loaded_at")
    )
    jobs.build_warehouse(
        dataset["stg_vehicles"], dataset["stg_weather"], initial_timetables, warehouse
    )
    audit = UpsertAudit(warehouse.facts)
    jobs.build_warehouse(
        dataset["stg_vehicles"], dataset["stg_weather"], timetables, warehouse
    )
    return audit.rows().select(*ARRIVALS, ACTION)


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each warehouse key constraint."""
    dataset = Dataset(spark, data_dir)
    return check_integrity(dataset.tables(), scratch_path(spark), dataset.settings)
