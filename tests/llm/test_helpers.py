"""Tests for the shared helpers that operators use to distribute work and tolerate executor loss."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import count

from stopclock.llm.batches import slice_by_bytes
from stopclock.llm.columns import bounded_sample, aggregate_by_key, sanitize_utf8
from stopclock.llm.workspace import materialise_result, workspace
from stopclock.runtime.scratch import CHECKPOINT_SETTING
from tests.building import values


def test_joining_aggregate_on_hot_key_uses_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "4k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = df.join(aggregate_by_key(df, "key", size=count("*")), "key")
    assert max(row.size for row in joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_sample, second_sample = (
        values(
            bounded_sample(
                spark.range(5000, numPartitions=n_partitions), "id", 100, seed=1
            ),
            "id",
        )
        for n_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 100
    assert values(bounded_sample(spark.range(3), "id", 100, seed=1), "id") == [0, 1, 2]


def test_workspace_cleans_up_intermediates_in_checkpoint_dir_and_keeps_results(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with workspace(spark) as checkpoint:
        intermediate_df = checkpoint(
            spark.range(6).selectExpr("id % 3 AS id").distinct()
        )
        result_df = materialise_result(intermediate_df)
        files = [
            Path(uri.removeprefix("file://")) for uri in intermediate_df.inputFiles()
        ]
    assert all(
        file.is_relative_to(checkpoint_dir.removeprefix("file:")) for file in files
    )
    assert not any(file.exists() for file in files)
    assert values(result_df, "id") == [0, 1, 2]


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["abc", None, "", "abcd", "x" * 50, "abc", "abcdefg"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 8)
    ]
    assert batches == [["abc", None, "", "abcd"], ["x" * 50, "abc"], ["abcdefg"]]


def test_sanitize_utf8_replaces_invalid_bytes_and_nulls(spark):
    # The invalid UTF-8 byte (0xFF) is synthetic test data.
    df = spark.sql("SELECT explode(array(string(X'61FF62'), NULL)) AS text")
    assert values(df.select(sanitize_utf8("text")), "text") == ["", "a\ufffdb"]
