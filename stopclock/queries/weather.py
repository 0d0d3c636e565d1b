"""Queries for the weather backfill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import weather
from stopclock.operators.snapshots import snapshot_index
from stopclock.plans import weather as jobs
from stopclock.sources.dataset import Dataset


def snapshots_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle snapshots that have no weather file yet."""
    dataset = Dataset(spark, data_dir)
    index_df = snapshot_index(dataset["vehicle_snapshots"])
    return weather.snapshots_missing_weather(index_df, dataset["weather_snapshots"])


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing weather files and return each snapshot's outcome."""
    dataset = Dataset(spark, data_dir)
    report = jobs.backfill_weather(*dataset.archives(), dataset["weather_history"])
    return report.outcomes.select(weather.OUTCOME_COLUMNS)


def backfill_weather_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 11, 23),
    days_back: int = 2,
) -> DataFrame:
    """Run the twice-daily backfill on the folders for ``as_of`` and ``days_back`` prior days."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset["weather_history"]
    report = jobs.backfill_weather(
        *dataset.archives(), history_df, days_back=days_back, as_of=as_of
    )
    return report.outcomes.select(weather.OUTCOME_COLUMNS)


def weather_backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per day whose weather is present, can be backfilled or is unavailable."""
    dataset = Dataset(spark, data_dir)
    index_df = snapshot_index(dataset["vehicle_snapshots"])
    history_df = dataset["weather_history"]
    outcomes_df = weather.match_weather(
        index_df, dataset["weather_snapshots"], history_df
    )
    return weather.backfill_summary(outcomes_df, history_df)
