"""Read GTFS feed folders from a file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, size, split

from stopclock.functions.text import decode_uri, parent_folder, relative_path
from stopclock.runtime.folders import Folder
from stopclock.runtime.scratch import materialize
from stopclock.schemas import FEED_FILES


def read_feed_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the GTFS files in each immediate subfolder of ``root`` as text lines.

    A multi-file CSV read would apply the first file's header to every file. Reading lines lets all
    feeds share one splittable scan while each file is parsed with its own header. GTFS forbids
    line breaks inside values, so each line is one record.

    ``line_no`` increases monotonically within each file but is not consecutive. It is the split's
    byte offset plus the row's index in its task, and a task reads fewer rows than a split has
    bytes.
    """
    pattern = "{" + ",".join(["feed_info", *FEED_FILES]) + "}.txt"
    lines = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter=pattern)
    uri = col("_metadata.file_path")
    is_in_feed_folder = (
        size(split(relative_path(uri, Folder(spark, root).depth()), "/")) == 2
    )
    task_row_index = monotonically_increasing_id() % (1 << 33)
    return materialize(
        lines.filter(is_in_feed_folder).select(
            decode_uri(parent_folder(uri)).alias("feed_dir"),
            col("_metadata.file_name").alias("file_name"),
            (col("_metadata.file_block_start") + task_row_index).alias("line_no"),
            col("value").alias("line_text"),
        )
    )
