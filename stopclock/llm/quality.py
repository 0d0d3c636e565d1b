"""Score document quality with a conditional random field that labels each line good or bad.

A document's score is the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    xxhash64,
)

from stopclock.llm.batches import (
    Columns,
    binary_column,
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
    ship_package,
)
from stopclock.llm.columns import bounded_sample, sanitize_utf8
from stopclock.llm.crf import LinearChainCRF, ChainBatch
from stopclock.llm.line_features import NUM_FEATURES, LineFeatures

THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting on at most ``max_documents`` whole documents of up to ``max_lines``.

    Only their features are collected to the driver. These limits do not apply to scoring.
    """

    max_documents: int = 5000
    max_lines: int = 256
    penalty: float = 0.02
    steps: int = 200
    seed: int = 0


def held_out(folds: int = 5) -> Column:
    """Flag one ``doc_id`` in ``folds`` for the test set. Null ids are never flagged."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LinearChainCRF:
    """Train on ``labels`` (``doc_id``, ``quality``); each line inherits its document's label.

    Labels other than 0 and 1, conflicting labels and labels with no matching document are ignored.
    ``docs`` is deduplicated by id. With no labels, the model scores every line 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .filter(col("good").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", config.max_documents, config.seed
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.max("text").alias("text"))
        .select(xxhash64("doc_id").alias("order"), "good", sanitize_utf8("text"))
    )
    bytes_per_line = NUM_FEATURES * np.dtype(np.float32).itemsize
    doc_features = map_texts(
        examples, "text", _extract_features, "order long, good double, features binary"
    )
    short_docs = doc_features.filter(
        length("features") <= config.max_lines * bytes_per_line
    )
    sample = short_docs.toArrow().sort_by("order")

    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    lengths = np.array(pc.binary_length(sample["features"]), np.int64) // bytes_per_line
    chains = ChainBatch(features.reshape(-1, NUM_FEATURES).astype(np.float64), lengths)
    line_labels = np.repeat(sample["good"].to_numpy(), lengths)
    return LinearChainCRF.fit(chains, line_labels, config.penalty, config.steps)


def _extract_features(batch: pa.RecordBatch) -> Columns:
    lines = LineFeatures.of(batch["text"])
    offsets = (
        lengths_to_offsets(np.bincount(lines.owners, minlength=len(batch)))
        * NUM_FEATURES
    )
    features = binary_column(lines.features, offsets)
    return {"order": batch["order"], "good": batch["good"], "features": features}


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.StructArray:
    lines = LineFeatures.of(texts)
    lengths = np.bincount(lines.owners, minlength=len(texts))
    marginals = model.marginals(ChainBatch(lines.features, lengths))
    expected_good_chars = np.bincount(lines.owners, lines.sizes * marginals, len(texts))
    scores = expected_good_chars / np.maximum(
        np.bincount(lines.owners, lines.sizes, len(texts)), 1
    )
    line_scores = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), marginals
    )
    return pa.StructArray.from_arrays(
        [np.minimum(scores, 1), line_scores], ["score", "line_scores"]
    )


def _quality_score_column(docs: DataFrame, model: LinearChainCRF) -> Column:
    ship_package(docs.sparkSession)

    @arrow_udf("struct<score: double, line_scores: array<double>>")
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, 4 << 20)
        return pa.concat_arrays([_score_texts(model, texts[chunk]) for chunk in chunks])

    return score_batch(sanitize_utf8("text"))


def score_documents(
    docs: DataFrame, model: LinearChainCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``line_scores`` for each row of ``docs``.

    ``predicted`` is 1 if the score is at least ``threshold``, and ``line_scores`` holds the
    probability that each non-blank line is good. Scoring uses only the text, with no truncation or
    shuffle, so identical texts get identical scores regardless of their ids and other columns. Null
    or blank text scores 0. Empty input returns no rows.
    """
    scored = docs.select("doc_id", _quality_score_column(docs, model).alias("found"))
    predicted = (col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.line_scores")


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_documents` predicts to be good, unchanged."""
    return docs.filter(_quality_score_column(docs, model)["score"] >= threshold)
