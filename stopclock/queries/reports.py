"""Queries for the analytics mart and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import reports
from stopclock.plans import mart as jobs
from stopclock.plans.analysis import analyse_delays
from stopclock.plans.mart import MART_VIEW
from stopclock.runtime.scratch import scratch_path
from stopclock.sources.dataset import Dataset
from stopclock.sources.mart_csv import mart_csv

DASHBOARD_QUESTION = f"""
SELECT route_type, part_of_day, weather_category,
       count(*) AS events, avg(delay_seconds) AS mean_delay, count(DISTINCT route_id) AS routes
FROM {MART_VIEW}
GROUP BY route_type, part_of_day, weather_category
"""


def analytics_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts with all their dimensions, also registered as ``v_analytics_master``."""
    Dataset(spark, data_dir).analytics_master().createOrReplaceTempView(MART_VIEW)
    return spark.table(MART_VIEW)


def mart_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all layers as SQL views and query the delay by mode, part of day and weather."""
    dataset = Dataset(spark, data_dir)
    jobs.register_views(dataset.tables(), dataset.settings)
    return spark.sql(DASHBOARD_QUESTION)


def export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart as CSV and read it back."""
    export_path = scratch_path(spark)
    jobs.export_mart_csv(Dataset(spark, data_dir).analytics_master(), export_path)
    return mart_csv(spark, export_path).read()


def delay_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart, write all report tables and return the mean delays by section."""
    export_path = scratch_path(spark)
    jobs.export_mart_csv(Dataset(spark, data_dir).analytics_master(), export_path)
    return analyse_delays(spark, export_path, scratch_path(spark))["delay_sections"]


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay for each hour of the day."""
    return reports.delay_by_hour(Dataset(spark, data_dir).delay_events())


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay for each day of the week."""
    return reports.delay_by_weekday(Dataset(spark, data_dir).delay_events())


def delay_by_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay for morning, afternoon, evening and night."""
    return reports.delay_by_part_of_day(Dataset(spark, data_dir).delay_events())


def delay_hour_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean delay by hour and weekday for the heat map."""
    return reports.delay_hour_weekday_pivot(Dataset(spark, data_dir).delay_events())


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay in rainy, sunny and cloudy weather."""
    return reports.delay_by_weather(Dataset(spark, data_dir).delay_events())


def delay_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay and event count for each transport mode."""
    return reports.delay_by_route_type(Dataset(spark, data_dir).delay_events())


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the highest mean delay."""
    return reports.top_delayed_routes(Dataset(spark, data_dir).delay_events())


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's row count, date range and distinct route, stop and vehicle counts."""
    return reports.dataset_overview(Dataset(spark, data_dir).analytics_master())


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route, stop and vehicle counts, overall and per transport mode."""
    return reports.approx_distinct_entities(Dataset(spark, data_dir).analytics_master())


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each analysis column that contains nulls."""
    return reports.missing_values(Dataset(spark, data_dir).analytics_master())


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics with exact quartiles for each numeric and time column."""
    return reports.describe_columns(Dataset(spark, data_dir).delay_events())


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles for each numeric column."""
    return reports.approx_describe_columns(Dataset(spark, data_dir).delay_events())


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, standard deviation, minimum and maximum of the delay."""
    return reports.delay_summary(Dataset(spark, data_dir).delay_events())


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80-bin histogram of delays clipped to +/-30 minutes."""
    return reports.delay_histogram(Dataset(spark, data_dir).delay_events())


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts for the delay box plot."""
    return reports.delay_box_stats(Dataset(spark, data_dir).delay_events())


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events for each delay value beyond the box plot whiskers."""
    return reports.delay_outliers(Dataset(spark, data_dir).delay_events())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between delay, weather measures, hour and weekday."""
    return reports.correlation_matrix(Dataset(spark, data_dir).delay_events())


def weather_delay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 events deterministically for plotting delay against temperature and rain."""
    return reports.weather_delay_sample(Dataset(spark, data_dir).delay_events())
