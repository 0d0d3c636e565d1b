"""Batch job for the exploratory delay analysis."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import reports
from stopclock.runtime.scratch import materialized
from stopclock.runtime.session import run_concurrently
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.mart_csv import read_analysis_columns
from stopclock.sources.tables import Table

Report = Callable[[DataFrame], DataFrame]


def write_reports(
    df: DataFrame, report_builders: Mapping[str, Report], output_dir: str
) -> dict[str, DataFrame]:
    """Run each report on ``df``, overwrite ``output_dir/<name>`` and return the written tables."""

    def write_report(name: str) -> DataFrame:
        report = report_builders[name](df)
        table = Table(df.sparkSession, f"{output_dir}/{name}", dict(report.dtypes))
        table.replace(report)
        return table.read()

    written_reports = run_concurrently(
        df.sparkSession, *(partial(write_report, name) for name in report_builders)
    )
    return dict(zip(report_builders, written_reports, strict=True))


def analyse_delays(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Write all report tables from a CSV export of the mart, parsing the CSV only once."""
    report_builders = {
        "describe_columns": reports.describe_columns,
        "dataset_overview": reports.dataset_overview,
        "missing_values": reports.missing_values,
        "delay_summary": reports.delay_summary,
        "delay_histogram": partial(reports.delay_histogram, settings=settings),
        "delay_box_stats": reports.delay_box_stats,
        "delay_outliers": reports.delay_outliers,
        "correlation_matrix": reports.correlation_matrix,
        "delay_sections": reports.delay_sections,
        "delay_by_hour": reports.delay_by_hour,
        "delay_by_weekday": reports.delay_by_weekday,
        "delay_by_part_of_day": reports.delay_by_part_of_day,
        "delay_hour_weekday_pivot": reports.delay_hour_weekday_pivot,
        "delay_by_weather": reports.delay_by_weather,
        "delay_by_route_type": reports.delay_by_route_type,
        "weather_delay_sample": reports.weather_delay_sample,
        "top_delayed_routes": reports.top_delayed_routes,
    }
    with materialized(read_analysis_columns(spark, export_path)) as mart:
        return write_reports(mart, report_builders, output_dir)
