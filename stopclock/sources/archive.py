"""Raw JSON archives of vehicle and weather snapshots."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get_json_object,
    left,
    length,
    lit,
    replace,
    struct,
    substring_index,
    to_json,
)
from pyspark.sql.streaming import DataStreamReader

from stopclock.functions.text import parent_folder, relative_path
from stopclock.runtime.folders import Folder, to_scala_seq, escape_glob
from stopclock.runtime.session import create_empty_df
from stopclock.schemas import DOCUMENTS
from stopclock.sources.tables import partition_values

_BUNDLES_DIR = "bundles"
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


@dataclass(frozen=True)
class Archive:
    """JSON documents under ``root``, exposed as rows with ``path`` and ``body`` columns.

    Collectors land one file per document, in one folder per date. Spark jobs append JSON Lines
    under ``bundles/folder=<date>``, with the document path in each line, because millions of small
    files would slow down every later scan. If the collector files have been compacted into a
    table, pass it as ``landed``.
    """

    spark: SparkSession
    root: str
    landed: DataFrame | None = None

    def documents(self, folders: Sequence[str | None] | None = None) -> DataFrame:
        """Read all documents, or only the given date folders without listing other dates."""
        return self.landed_files(folders).unionByName(self._bundled(folders))

    def landed_files(self, folders: Sequence[str | None] | None = None) -> DataFrame:
        """Read documents landed by collectors, excluding bundles written by Spark jobs."""
        if self.landed is not None:
            return _filter_by_folders(self.landed.select(*DOCUMENTS), folders)
        if not Folder(self.spark, self.root).exists():
            raise FileNotFoundError(f"there is no archive at {self.root}")
        full_scan = folders is None or None in folders
        paths = [self.root] if full_scan else list(self._find(self.root, set(folders)))
        if not paths:
            return create_empty_df(self.spark, DOCUMENTS)
        files = self.spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        all_files = _with_uri(files).unionByName(self._empty_files(paths))
        return _filter_by_folders(self._below_root(all_files), folders)

    def empty_files(self) -> DataFrame:
        """Return zero-byte files under ``root``, such as those left by a crashed collector."""
        return self._below_root(self._empty_files([self.root]))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the documents under ``root``, reading each file once regardless of age.

        Unlike :meth:`documents`, this skips zero-byte files (see :meth:`empty_files`).
        """

        def create_reader() -> DataStreamReader:
            rate_limit = (
                {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
            )
            return self.spark.readStream.options(maxFileAge="36500d", **rate_limit)

        self.create()
        lines = create_reader().text(self._bundle_root, recursiveFileLookup=True)
        files = create_reader().text(
            self.root, wholetext=True, recursiveFileLookup=True
        )
        return self._below_root(_with_uri(files)).unionByName(_from_bundle_lines(lines))

    def create(self) -> None:
        """Create the archive if it does not exist. Reading a missing archive raises an error."""
        Folder(self.spark, self._bundle_root).create()

    def add(self, documents: DataFrame) -> None:
        """Append rows with ``path``, ``metadata`` (struct) and ``data`` (JSON string) columns.

        Paths written by an earlier call are skipped, so reruns are idempotent.
        """
        documents = documents.withColumn("folder", parent_folder(col("path")))
        if Folder(self.spark, self._bundle_root).names():
            existing = self._bundled(partition_values(documents, "folder"))
            documents = documents.join(existing.select("path"), "path", "left_anti")
        envelope = to_json(struct("path", "metadata"))
        payload = replace(replace("data", lit("\n"), lit(" ")), lit("\r"), lit(" "))
        json_line = concat(
            left(envelope, length(envelope) - 1), lit(',"data":'), payload, lit("}")
        )
        (
            documents.select(json_line.alias("value"), "folder")
            .hint("rebalance", "folder")
            .write.partitionBy("folder")
            # With a shared attempt ID, this job would also commit an interrupted job's output.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
            .mode("append")
            .text(self._bundle_root)
        )

    @property
    def _bundle_root(self) -> str:
        return f"{self.root}/{_BUNDLES_DIR}"

    def _bundled(self, folders: Sequence[str | None] | None) -> DataFrame:
        partitions = Folder(self.spark, self._bundle_root).names()
        if folders is not None and _are_date_folders(folders):
            partitions = sorted(
                {f"folder={folder}" for folder in folders}.intersection(partitions)
            )
        if not partitions:
            return create_empty_df(self.spark, DOCUMENTS)
        lines = self.spark.read.text(
            [f"{self._bundle_root}/{name}" for name in partitions]
        )
        return _filter_by_folders(_from_bundle_lines(lines).select(*DOCUMENTS), folders)

    def _find(self, path: str, folder_names: set[str]) -> Iterator[str]:
        """Yield matching folder paths across all collectors. Date folders are never nested."""
        for name in (
            name for name in Folder(self.spark, path).names() if ".json" not in name
        ):
            child_path = f"{path}/{name}"
            if name in folder_names:
                yield escape_glob(child_path)
            elif child_path != self._bundle_root and not _are_date_folders(
                [name, *folder_names]
            ):
                yield from self._find(child_path, folder_names)

    def _empty_files(self, paths: list[str]) -> DataFrame:
        """Find zero-byte files, which Spark lists but skips in scans, without opening any file."""
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        uris = to_scala_seq(self.spark, files._jdf.inputFiles())
        encoder = getattr(self.spark._jvm, "org.apache.spark.sql.Encoders").STRING()
        listing = DataFrame(
            self.spark._jsparkSession.createDataset(uris, encoder), self.spark
        )
        is_scanned = relative_path(col("value"), 0) == relative_path(col("scanned"), 0)
        scanned = files.select(col("_metadata.file_path").alias("scanned"))
        empty_files = listing.join(scanned, is_scanned, "left_anti")
        return empty_files.select(col("value").alias("uri"), lit("").alias("body"))

    def _below_root(self, files: DataFrame) -> DataFrame:
        path = relative_path(col("uri"), Folder(self.spark, self.root).depth())
        documents = files.select(path.alias("path"), "body")
        return documents.filter(~col("path").startswith(f"{_BUNDLES_DIR}/"))


def _with_uri(files: DataFrame) -> DataFrame:
    return files.select(
        col("_metadata.file_path").alias("uri"), col("value").alias("body")
    )


def _are_date_folders(folders: Sequence[str | None]) -> bool:
    return all(_DATE_PATTERN.fullmatch(folder or "") for folder in folders)


def _filter_by_folders(
    documents: DataFrame, folders: Sequence[str | None] | None
) -> DataFrame:
    """Filter documents by immediate parent folder. A ``None`` entry matches the root."""
    if folders is None:
        return documents
    folder = coalesce(parent_folder(col("path")), lit(""))
    return documents.filter(folder.isin([name or "" for name in folders]))


def _from_bundle_lines(lines: DataFrame) -> DataFrame:
    path_json = concat(substring_index("value", ',"metadata":', 1), lit("}"))
    documents = lines.withColumn("path", get_json_object(path_json, "$.path"))
    return documents.withColumnRenamed("value", "body")
