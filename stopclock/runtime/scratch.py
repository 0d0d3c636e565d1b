"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stopclock.runtime.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    return TemporaryFolder(spark, _get_scratch_root(spark)).path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new, empty folder that is deleted when the context exits."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    try:
        yield folder.path
    finally:
        folder.remove()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until application exit.

    The copy survives executor loss, allows column pruning in later scans, and gives the planner
    accurate size statistics, so that it is broadcast only if it is small.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the context exits."""
    with scratch_folder(rows.sparkSession) as path:
        yield _write_and_read(rows, path)
