"""Streaming ingestion of archive documents. There is no watermark, so no late file is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.clock import to_local_time
from stopclock.functions.text import parent_folder
from stopclock.operators import weather
from stopclock.operators.snapshots import SnapshotKind, snapshot_index
from stopclock.runtime.scratch import materialized
from stopclock.schemas import REJECTED_SNAPSHOTS, STAGING, Schema, to_ddl
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.archive import Archive
from stopclock.sources.tables import Table, partition_values
from stopclock.streaming.runner import Progress

_OUTCOMES: Schema = {
    "path": "string",
    "weather_path": "string",
    "status": "string",
    "reading_dt": "bigint",
    "gap_seconds": "bigint",
    "temp": "double",
    "batch": "bigint",
}


class StreamedStaging:
    """Append-only staging tables under ``root``, written by Spark's exactly-once file sink."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.root = root
        self.settings = settings

    def start(
        self, documents: DataFrame, kind: SnapshotKind, runner: Progress
    ) -> list[StreamingQuery]:
        """Start queries that append each new document's rows and quarantine invalid documents."""
        created_at = to_local_time(current_timestamp(), self.settings.zone)
        outputs = {
            kind.table: kind.stage(documents, self.settings).withColumn(
                "created_at", created_at
            ),
            f"{kind.table}_rejected": kind.rejected(documents, self.settings),
        }
        return [
            runner.start(
                df.writeStream.format("parquet").option("path", self._path(name)), name
            )
            for name, df in outputs.items()
        ]

    def read(self, kind: SnapshotKind) -> DataFrame:
        """Read the rows staged so far."""
        return self.spark.read.schema(_staged_schema(kind)).parquet(
            self._path(kind.table)
        )

    def rejected(self, kind: SnapshotKind) -> DataFrame:
        """Read the documents quarantined so far."""
        reader = self.spark.read.schema(to_ddl(REJECTED_SNAPSHOTS))
        return reader.parquet(self._path(f"{kind.table}_rejected"))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _staged_schema(kind: SnapshotKind) -> str:
    return to_ddl({**kind.origin, **STAGING[kind.table]})


def backfill_outcomes(spark: SparkSession, path: str) -> Table:
    """Return the table where :func:`stream_weather_backfill` records each snapshot's outcome."""
    return Table(spark, path, _OUTCOMES, partition_by="batch")


def stream_weather_backfill(
    vehicle_documents: DataFrame,
    weather_archive: Archive,
    history: DataFrame,
    outcomes: Table,
    runner: Progress,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Backfill the nearest reading for each new snapshot that has no collected weather.

    A replayed batch overwrites its own outcomes, and the archive skips existing documents.
    Each batch lists only the date directories of its own snapshots.
    """

    def backfill_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(snapshot_index(batch_df, settings)) as index_df:
            folders_df = index_df.select(
                parent_folder(weather.derive_weather_path()).alias("folder")
            )
            existing_files = weather_archive.landed_files(
                partition_values(folders_df, "folder")
            )
            with materialized(
                weather.match_weather(index_df, existing_files, history, settings)
            ) as matched_df:
                weather_archive.add(weather.weather_documents(matched_df, settings))
                outcomes.replace_partitions(
                    matched_df.withColumn("batch", lit(batch_id)), [batch_id]
                )

    weather_archive.create()
    return runner.start(
        vehicle_documents.writeStream.foreachBatch(backfill_batch), "weather_backfill"
    )
