"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stopclock.runtime.scratch import is_local_session, scratch_path
from stopclock.schemas import Schema, to_ddl

SETTING_PREFIX = "spark.stopclock.jdbc."
URL_SETTING = f"{SETTING_PREFIX}url"


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` caps the parallel connections per table read or write."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Connect as ``spark.stopclock.jdbc.url``, ``.user``, ``.password`` and so on say."""
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"{URL_SETTING} is not set")
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database. It is single-process, so it requires local mode."""
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        derby_dir = scratch_path(spark).removeprefix("file:")
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
        database = cls(f"jdbc:derby:{derby_dir}/staging")
        # Create the database up front to avoid a race between concurrent writers.
        database._load(spark, create="true", dbtable="SYSIBM.SYSDUMMY1")
        return database

    def replace(self, name: str, df: DataFrame, schema: Schema) -> None:
        """Truncate and reload a table, preserving indexes and grants. Create it if missing.

        If an executor is lost just after a task commits, the retry inserts duplicate rows, so the
        load fails unless the final row count matches the input.
        """
        options = {
            "dbtable": name,
            "createTableColumnTypes": to_ddl(schema),
            "truncate": "true",
        }
        writer = df.select(*schema).repartition(self.connections).write.format("jdbc")
        writer.options(**self._connection(), **options).mode("overwrite").save()

        actual = self._load(
            df.sparkSession, query=f"SELECT count(*) AS n FROM {name}"
        ).first()[0]
        if actual != (expected := df.count()):
            raise RuntimeError(
                f"{name} holds {actual} rows instead of {expected}; load it again"
            )

    def read(
        self, spark: SparkSession, source: str, partition_by: str | None = None
    ) -> DataFrame:
        """Read a table or a ``(SELECT ...) alias`` subquery and lowercase its column names.

        ``partition_by`` is a numeric, date or timestamp column, ideally indexed. Its range is split
        evenly across the connections. If omitted, the read uses a single connection.
        """
        df = self._load(spark, dbtable=source)
        if partition_by:
            (column,) = (
                name for name in df.columns if name.lower() == partition_by.lower()
            )
            ranges = self._ranges(spark, source, column)
            df = spark.read.jdbc(
                self.url, source, predicates=ranges, properties=self._options()
            )
        return df.toDF(*(name.lower() for name in df.columns))

    def _ranges(self, spark: SparkSession, source: str, column: str) -> list[str]:
        """Build partition predicates such that each row matches exactly one.

        Spark's built-in JDBC partitioning does not support ``timestamp_ntz`` columns.
        """
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        quoted_col = dialect.quoteIdentifier(column)
        query = f"SELECT min({quoted_col}) AS lowest, max({quoted_col}) AS highest FROM {source}"
        low, high = self._load(spark, query=query).first()
        steps = range(1, self.connections) if low is not None else ()
        boundaries = sorted(
            {low + (high - low) * step // self.connections for step in steps}
        )
        predicates = [
            " AND ".join(
                [f"{quoted_col} IS NOT NULL"]
                + (
                    []
                    if start is None
                    else [f"{quoted_col} >= {_to_jdbc_literal(start)}"]
                )
                + ([] if end is None else [f"{quoted_col} < {_to_jdbc_literal(end)}"])
            )
            for start, end in pairwise([None, *boundaries, None])
        ]
        return [f"{quoted_col} IS NULL OR {predicates[0]}", *predicates[1:]]

    def _options(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return defaults | dict(self.options)

    def _connection(self) -> dict[str, str]:
        return {**self._options(), "url": self.url}

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        return spark.read.format("jdbc").options(**self._connection(), **options).load()


def _to_jdbc_literal(value: object) -> str:
    """Format a SQL literal, using portable JDBC escape syntax for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)
