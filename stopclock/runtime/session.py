"""Session defaults and small helpers for running jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.schemas import Schema, to_ddl


def session_builder(app_name: str = "stopclock") -> SparkSession.Builder:
    """Return a session builder with the jobs' tuning settings, which do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Returns results in submission order. Waits for all steps to finish before raising any error.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    return spark.range(0).selectExpr(*columns).limit(0)


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python on executors."""
    if not rows:
        return create_empty_df(spark, schema)
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_labels_df(
    spark: SparkSession, column: str, labels: Sequence[str]
) -> DataFrame:
    """Return the labels with a zero-based ``position``, so reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(
        posexplode(lit(list(labels)).cast("array<string>")).alias("position", column)
    )
