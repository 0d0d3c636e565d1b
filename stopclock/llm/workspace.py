"""Materialise an operator's intermediate DataFrames so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stopclock.runtime.scratch import scratch_folder, scratch_path

type Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since the files are not needed after a write."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _materialise_parquet(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """A function that stores rows under ``spark.checkpoint.dir`` until the block ends."""
    counter = count()
    with scratch_folder(spark) as folder:
        yield lambda df: _materialise_parquet(df, f"{folder}/{next(counter)}")


def materialise_result(df: DataFrame) -> DataFrame:
    """Materialise a result that must outlive its workspace; keep it until the application ends."""
    return _materialise_parquet(df, f"{scratch_path(df.sparkSession)}/rows")
