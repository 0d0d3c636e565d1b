"""Sliding windows over the events of each route.

Partitioning by route alone is prone to skew: a route with a third of all rows would send them all
to one task. Events are therefore indexed in a global order and split into fixed-size blocks. Each
block also gets a copy of the rows just before it, so it can compute its windows independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, sequence

from stopclock.functions.numeric import clip
from stopclock.operators.features import (
    SOURCE_COLUMNS,
    TRAIN,
    FeatureEncoding,
    TrainingScope,
)
from stopclock.operators.ranking import with_row_index
from stopclock.runtime.scratch import materialize
from stopclock.settings import DEFAULTS, Settings

BLOCK_ROWS = 2048

_GROUP_COLUMNS = ["route_id", "split"]
_ORDER_COLUMNS = ["scheduled_time", "trip_id", "stop_id", "event_id"]
_SAMPLE_COLUMNS = ["event_id", "split", "route_id", "label"]


def with_sequence_index(labelled_events: DataFrame) -> DataFrame:
    """Add a global row index ordered by route, split and scheduled time."""
    return with_row_index(
        labelled_events,
        [*_GROUP_COLUMNS, *_ORDER_COLUMNS],
        [*_SAMPLE_COLUMNS, *SOURCE_COLUMNS],
    )


def build_route_sequences(
    indexed_events: DataFrame,
    encoding: FeatureEncoding,
    settings: Settings = DEFAULTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build one sample per event with a full lookback window of preceding feature vectors.

    The label is the event's own. A window excludes delays and the target event, and never crosses a
    route or split boundary. Vectors are built after repartitioning, so only the narrow source
    columns are shuffled.
    """
    steps = settings.sequence_steps
    primary_block, last_block = (
        floor((col("row_index") + offset) / block_rows) for offset in (0, steps)
    )
    blocks = indexed_events.withColumn(
        "block", explode(sequence(primary_block, last_block))
    )
    block_window = Window.partitionBy("block", *_GROUP_COLUMNS).orderBy("row_index")

    def build_lag_array(column: str) -> Column:
        return array(
            *(F.lag(column, lag).over(block_window) for lag in range(steps, 0, -1))
        )

    lag_arrays = {
        "window_event_ids": build_lag_array("event_id"),
        "features": build_lag_array("vector"),
    }
    return (
        encoding.with_vector(blocks.repartition("block"))
        .withColumns({"place": F.row_number().over(block_window), **lag_arrays})
        .filter((col("block") == primary_block) & (col("place") > steps))
        .withColumn("label", col("label").cast("float"))
        .select(*_SAMPLE_COLUMNS, *lag_arrays)
    )


def build_sequence_labels(
    labelled_events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the samples of :func:`build_route_sequences` without windows, avoiding its shuffles.

    Drops the first ``sequence_steps`` events of each route and split. Spark also applies the rank
    limit before the shuffle, so even a skewed route shuffles only a few rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(*_ORDER_COLUMNS)
    )
    warmup_events = labelled_events.withColumn("place", row_number).filter(
        col("place") <= settings.sequence_steps
    )
    warmup_ids = materialize(warmup_events.select("event_id"))
    return labelled_events.join(warmup_ids, "event_id", "left_anti").select(
        *_SAMPLE_COLUMNS
    )


def build_training_samples(
    events: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, FeatureEncoding]:
    """Build samples for all three splits from mart rows, and return the fitted encoding too."""
    scope = TrainingScope.of(events, settings)
    indexed_events = with_sequence_index(scope.labelled(events))
    encoding = FeatureEncoding.fit(
        indexed_events.filter(col("split") == TRAIN), scope.indicators
    )
    return build_route_sequences(indexed_events, encoding, settings), encoding


def build_scoring_samples(
    events: DataFrame, encoding: FeatureEncoding, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build samples from mart rows using an existing encoding. Labels may be null."""
    label = clip(col("delay_seconds"), settings.clip_seconds)
    scoring_events = events.withColumns({"split": lit("scoring"), "label": label})
    return build_route_sequences(
        with_sequence_index(scoring_events), encoding, settings
    )
