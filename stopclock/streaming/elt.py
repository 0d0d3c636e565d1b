"""Streaming version of the nightly ELT job, which ingests archive files as they arrive."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stopclock.functions.clock import local_now, timestamp_ntz_lit
from stopclock.operators import arrivals, snapshots
from stopclock.operators.arrivals import Timetables
from stopclock.runtime.scratch import materialized
from stopclock.runtime.session import run_concurrently
from stopclock.sources.archive import Archive
from stopclock.sources.layers import Staging, Warehouse
from stopclock.streaming.aggregates import stream_dim_vehicle
from stopclock.streaming.facts import FactLoader
from stopclock.streaming.runner import Progress, await_all_queries


def stream_elt(
    vehicle_documents: DataFrame,
    weather_documents: DataFrame,
    staging: Staging,
    warehouse: Warehouse,
    runner: Progress,
    timetables: Timetables | None = None,
    archives: tuple[Archive, Archive] | None = None,
) -> None:
    """Load new documents into staging and the warehouse, blocking until the queries terminate.

    By default, timetables are reloaded from ``staging`` for each micro-batch, and a newly loaded
    feed also applies to previously ingested positions. If a batch job has reloaded staging, the
    stream cannot tell which files it processed, so it restarts with a new checkpoint.

    A file stream produces no rows for zero-byte files. To quarantine those too, pass the vehicle
    and weather archives as ``archives``. They are listed no more often than the stream lists them:
    once per run, or once per micro-batch for a long-running stream.
    """
    settings = warehouse.settings
    loader = FactLoader(warehouse)
    tables = staging.vehicles, staging.weather, staging.rejected
    for table in tables:
        table.recover()
    previous_id, *other_ids = {table.filled_by() for table in tables}
    stream_id = previous_id if previous_id and not other_ids else uuid4().hex

    def refresh_timetables() -> Timetables:
        current_timetables = timetables or staging.timetables()
        loader.adopt(current_timetables, staging.vehicles)
        return current_timetables

    def quarantine_empty_files() -> None:
        if archives:
            empty_files = snapshots.rejected_files(
                *map(Archive.empty_files, archives), settings
            )
            quarantined_df = staging.rejected.read()
            staging.rejected.append(
                empty_files.join(quarantined_df, ["archive", "path"], "left_anti")
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_timetables = refresh_timetables()
        audit_cols = {"created_at": timestamp_ntz_lit(local_now(settings.zone))}
        vehicle_batch = batch_df.filter("is_poll")
        weather_batch = batch_df.filter("NOT is_poll")
        rejected_df = snapshots.rejected_files(vehicle_batch, weather_batch, settings)
        with (
            materialized(
                snapshots.stage_vehicles(vehicle_batch, settings)
            ) as positions,
            materialized(snapshots.stage_weather(weather_batch, settings)) as weather,
        ):
            append_tasks = (
                partial(
                    table.append_batch, df.withColumns(audit_cols), stream_id, batch_id
                )
                for table, df in zip(
                    tables, (positions, weather, rejected_df), strict=True
                )
            )
            load_task = partial(
                loader.apply,
                arrivals.clean_observations(positions),
                weather,
                current_timetables,
            )
            run_concurrently(staging.spark, load_task, *append_tasks)
        if runner.interval:
            quarantine_empty_files()

    refresh_timetables()
    documents = vehicle_documents.withColumn("is_poll", lit(True)).unionByName(
        weather_documents.withColumn("is_poll", lit(False))
    )
    position_stream = snapshots.stage_vehicles(vehicle_documents, settings)
    await_all_queries(
        runner.start(
            documents.writeStream.foreachBatch(process_batch), f"elt-{stream_id}"
        ),
        stream_dim_vehicle(position_stream, warehouse, runner),
    )
    quarantine_empty_files()
