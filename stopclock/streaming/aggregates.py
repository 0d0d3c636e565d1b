"""Streaming aggregations for the dimensions and the dashboard table.

Each query runs the batch aggregation in update mode and upserts the rows changed by a micro-batch.
There is no watermark, so late data is never dropped. State holds one row per vehicle, hour or
report group, regardless of input volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopclock.operators import dimensions
from stopclock.operators.reports import mean_delay_by
from stopclock.runtime.scratch import materialized
from stopclock.schemas import Schema
from stopclock.sources.layers import Warehouse
from stopclock.sources.tables import Table
from stopclock.streaming.runner import Progress

_DASHBOARD_KEYS: Schema = {"date_iso": "date", "hour": "int", "route_type": "string"}
_DASHBOARD_MEASURES: Schema = {"events": "bigint", "mean_delay": "double"}


def _upsert_changes(
    aggregated_df: DataFrame,
    upsert: Callable[[DataFrame], object],
    runner: Progress,
    name: str,
) -> StreamingQuery:
    writer = aggregated_df.writeStream.outputMode("update")
    return runner.start(writer.foreachBatch(lambda batch_df, _: upsert(batch_df)), name)


def stream_dim_vehicle(
    positions: DataFrame, warehouse: Warehouse, runner: Progress
) -> StreamingQuery:
    """Upsert each vehicle's latest attributes. Older rows that arrive late have no effect."""
    latest_df = dimensions.dim_vehicle(positions)
    return _upsert_changes(latest_df, warehouse.upsert_vehicles, runner, "dim_vehicle")


def stream_dim_weather(
    weather: DataFrame, warehouse: Warehouse, runner: Progress
) -> StreamingQuery:
    """Upsert each hour's earliest weather reading, even if that reading arrives late."""
    earliest_df = dimensions.dim_weather(weather)
    return _upsert_changes(earliest_df, warehouse.upsert_weather, runner, "dim_weather")


def delay_dashboard(spark: SparkSession, path: str) -> Table:
    """Return the sink table for :func:`stream_delay_report`. A batch rewrites only its dates."""
    return Table(
        spark,
        path,
        _DASHBOARD_KEYS | _DASHBOARD_MEASURES,
        partition_by="date_iso",
        rebalance=True,
    )


def stream_delay_report(
    events: DataFrame, dashboard: Table, runner: Progress
) -> StreamingQuery:
    """Upsert event count and mean delay by date, hour and route type from new mart rows."""

    def upsert_batch(batch_df: DataFrame) -> None:
        with materialized(batch_df) as updates_df:
            dashboard.upsert(
                updates_df, list(_DASHBOARD_KEYS), list(_DASHBOARD_MEASURES)
            )

    return _upsert_changes(
        mean_delay_by(events, *_DASHBOARD_KEYS), upsert_batch, runner, "delay_report"
    )
