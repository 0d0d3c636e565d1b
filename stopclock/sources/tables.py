"""Tables stored as plain Parquet or CSV directories that any tool can read.

An in-place overwrite deletes the existing rows before the new ones are committed, and an upsert
needs to read those rows. New files are therefore written under ``_pending`` and committed by
renaming. If a job fails mid-commit, the next run completes the commit first. Replaced files are
never deleted; they move to ``_superseded``, which readers ignore. Each table supports one writer
at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from stopclock.operators import merge
from stopclock.runtime.folders import Folder, TemporaryFolder
from stopclock.runtime.scratch import materialize, materialized
from stopclock.runtime.session import create_empty_df
from stopclock.schemas import Schema, to_ddl

_PENDING, _SUPERSEDED = "_pending", "_superseded"
# Lists the entries a pending load replaces. Written last, so it also marks the load as complete.
_REPLACES_MANIFEST = "_replaces.json"
_STREAM_FILE_PATTERN = re.compile(r"part-stream-(\w+)-batch-\d+-")


@dataclass
class Table:
    """A table with a declared schema at ``path``. It reads as empty until first written.

    ``partition_by`` names a non-null date or integer column; a load then rewrites only the affected
    partitions. ``rebalance`` redistributes each load into evenly sized files, splitting large
    partitions. ``prepare`` is applied to all rows before writing, to assign or validate their ids.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    rebalance: bool = False
    prepare: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    audit: UpsertAudit | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return bool(self._entries())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table or the given partitions. Consume the result before they are overwritten."""
        if any(
            self._folder(_PENDING, load_id, _REPLACES_MANIFEST).exists()
            for load_id in self._pending()
        ):
            raise RuntimeError(
                f"{self.path} is half replaced; wait for its job, or run that again"
            )
        entries = self._entries(partitions)
        if not entries:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.schema))
        reader = reader.options(
            basePath=self.path, pathGlobFilter="part-*", **self.read_options
        )
        paths = (
            [f"{self.path}/{entry}" for entry in entries]
            if self.partition_by
            else self.path
        )
        return reader.load(paths).select(*self.schema)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return [entry.partition("=")[2] for entry in self._entries()]

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``. Like all writes, return the number of rows written."""
        return self.replace_partitions(df, None)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object] | None
    ) -> int:
        """Overwrite the given partitions with ``df``, emptying any that receive no rows."""
        self.recover()
        return self._load(df, self._entries(partitions))

    def drop_partitions(self, partitions: Iterable[object]) -> None:
        """Drop the given partitions without running a Spark job."""
        self.recover()
        self._swap_in(self._new_load(), self._entries(partitions))

    def append(self, df: DataFrame) -> int:
        """Append rows to an unpartitioned table without rewriting its existing files."""
        self.recover()
        return self._load(df, [])

    def append_batch(self, df: DataFrame, stream_id: str, batch_id: int) -> int:
        """Append a micro-batch idempotently. Batch 0 overwrites the whole table."""
        self.recover()
        prefix = f"part-stream-{stream_id}-batch-{batch_id}-"
        replaced = [
            entry
            for entry in self._entries()
            if not batch_id or entry.startswith(prefix)
        ]
        return self._load(df, replaced, prefix)

    def filled_by(self) -> str | None:
        """Return the id of the stream that populated the table, unless since overwritten."""
        stream_match = next(
            filter(None, map(_STREAM_FILE_PATTERN.match, self._entries())), None
        )
        return stream_match[1] if stream_match else None

    def upsert(
        self, source_df: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
    ) -> int:
        """Insert rows with new keys and update ``update_cols`` for existing keys.

        Only partitions with a new or changed row are rewritten. The keys must determine the
        partition, so rows are compared only in partitions present in both source and target. For a
        partitioned table, ``source_df`` is evaluated several times.
        """
        self.recover()
        shared_partitions, overlap_df, new_df = self._split(source_df)
        target_df = self.read(shared_partitions)
        if self.audit:
            self.audit.note(target_df, overlap_df, keys, shared_partitions)
        if not self._entries(shared_partitions):
            return self._load(merge.upsert(target_df, source_df, keys, update_cols), [])
        with materialized(
            merge.changed_rows(target_df, overlap_df, keys, update_cols)
        ) as changes_df:
            if changes_df.isEmpty() and new_df.isEmpty():
                return 0
            changed_partitions = self._partitions_of(changes_df)
            merged_df = merge.upsert(
                self.read(changed_partitions), changes_df, keys, update_cols
            )
            inserts_df = merge.upsert(
                create_empty_df(self.spark, self.schema), new_df, keys, update_cols
            )
            return self._load(
                merged_df.unionByName(inserts_df), self._entries(changed_partitions)
            )

    def recover(self) -> None:
        """Complete interrupted commits and move incomplete loads to ``_superseded``."""
        for load_id in self._pending():
            pending_dir = self._folder(_PENDING, load_id)
            if self._folder(_PENDING, load_id, _REPLACES_MANIFEST).exists():
                self._swap(
                    pending_dir, json.loads(pending_dir.read_text(_REPLACES_MANIFEST))
                )
            self._folder(_PENDING).move(load_id, self._folder(_SUPERSEDED, load_id))

    def _folder(self, *names: str) -> Folder:
        return Folder(self.spark, "/".join([self.path, *names]))

    def _pending(self) -> list[str]:
        return self._folder(_PENDING).names()

    def _partitions_of(self, df: DataFrame) -> list[object] | None:
        return partition_values(df, self.partition_by) if self.partition_by else None

    def _split(self, df: DataFrame) -> tuple[list[object] | None, DataFrame, DataFrame]:
        """Return the existing partitions ``df`` overlaps, its rows in them, and its other rows."""
        if not self.partition_by:
            return None, df, df.limit(0)
        existing_partitions = set(self.partitions())
        if not existing_partitions:
            return [], df.limit(0), df
        source_partitions = self._partitions_of(df)
        shared_partitions = [
            value for value in source_partitions if str(value) in existing_partitions
        ]
        if shared_partitions == source_partitions:
            return shared_partitions, df, df.limit(0)
        is_shared = col(self.partition_by).isin(shared_partitions).eqNullSafe(True)
        return shared_partitions, df.filter(is_shared), df.filter(~is_shared)

    def _entries(self, partitions: Iterable[object] | None = None) -> list[str]:
        """List the table's partition directories or data files, ignoring all other entries."""
        prefix = f"{self.partition_by}=" if self.partition_by else "part-"
        entries = [name for name in self._folder().names() if name.startswith(prefix)]
        if partitions is None:
            return entries
        return sorted(
            {f"{prefix}{value}" for value in partitions}.intersection(entries)
        )

    def _new_load(self) -> TemporaryFolder:
        return TemporaryFolder(
            self.spark, f"{self.path}/{_PENDING}", remove_at_exit=False
        )

    def _load(self, df: DataFrame, replaced: Sequence[str], prefix: str = "") -> int:
        partition_cols = [self.partition_by] if self.partition_by else []
        df = df.select(*self.schema)
        if self.prepare:
            df = self.prepare(df)
        if self.rebalance:
            df = df.hint("rebalance", *partition_cols)

        pending_dir = self._new_load()
        metrics = Observation()
        writer = df.observe(metrics, count("*").alias("rows")).write.partitionBy(
            partition_cols
        )
        writer.save(
            pending_dir.path, self.file_format, mode="append", **self.write_options
        )
        if prefix:
            for name in pending_dir.names():
                pending_dir.move(name, pending_dir, prefix + name.removeprefix("part-"))
        if metrics.get["rows"] or replaced or not self.exists():
            self._swap_in(pending_dir, replaced)
        else:
            pending_dir.remove()
        return metrics.get["rows"]

    def _swap_in(self, pending_dir: TemporaryFolder, replaced: Sequence[str]) -> None:
        pending_dir.publish_text(_REPLACES_MANIFEST, json.dumps(list(replaced)))
        self._swap(pending_dir, replaced)
        pending_dir.remove()

    def _swap(self, pending_dir: Folder, replaced: Sequence[str]) -> None:
        """Move replaced entries out, then pending entries in. A retry skips completed moves."""
        table_dir = self._folder()
        superseded_dir = self._folder(_SUPERSEDED, pending_dir.name)
        for entry in sorted(set(replaced) - set(superseded_dir.names())):
            table_dir.move(entry, superseded_dir)
        for entry in pending_dir.names():
            pending_dir.move(entry, table_dir)


class UpsertAudit:
    """Tracks subsequent upserts into a table, at the cost of one extra join per upsert.

    Keys are looked up only in partitions present in both source and target. Every other partition
    was either kept or inserted in full, so its rows need no shuffle.
    """

    def __init__(self, table: Table) -> None:
        self._table, self._actions = table, None
        self._shared, self._earlier = None, set()
        table.audit = self

    def note(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        keys: Sequence[str],
        shared_partitions: Sequence[object] | None = None,
    ) -> None:
        """Record an upcoming upsert's actions. The inputs may cover only ``shared_partitions``."""
        self._actions = materialize(
            merge.classify_upsert_actions(target_df, source_df, keys)
        )
        self._shared, self._earlier = shared_partitions, set(self._table.partitions())

    def rows(self) -> DataFrame:
        """Return the table's rows with the ``action`` the latest upsert applied to each."""
        if self._actions is None:
            return self._whole(None, merge.KEPT)
        df = self._table.read(self._shared)
        joined_df = df.join(self._actions, self._actions.columns[:-1], "left")
        audited_df = joined_df.select(*df.columns, merge.ACTION).fillna(
            merge.KEPT, [merge.ACTION]
        )
        if self._shared is None:
            return audited_df
        unchanged_df = self._whole(
            self._earlier - set(map(str, self._shared)), merge.KEPT
        )
        inserted_df = self._whole(
            set(self._table.partitions()) - self._earlier, merge.INSERTED
        )
        return audited_df.unionByName(unchanged_df).unionByName(inserted_df)

    def _whole(self, partitions: Iterable[object] | None, action: str) -> DataFrame:
        return self._table.read(partitions).withColumn(merge.ACTION, lit(action))


def partition_values(df: DataFrame, column: str) -> list[object]:
    """Collect a partition column's distinct values. The result is small: one per day or feed."""
    return [row[0] for row in df.select(column).distinct().collect()]


def superseded_paths(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield superseded directories of tables at or under ``root`` for a retention job to delete."""
    pending_loads = Folder(spark, f"{root}/{_PENDING}").names()
    for load_id in Folder(spark, f"{root}/{_SUPERSEDED}").names():
        if load_id not in pending_loads:
            yield f"{root}/{_SUPERSEDED}/{load_id}"
    for name in filter(str.isidentifier, Folder(spark, root).names()):
        yield from superseded_paths(spark, f"{root}/{name}")
