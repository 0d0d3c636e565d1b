"""Tests for the date-based split, feature scaling, sequence building and the model."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform, when

from stopclock.operators import evaluation, model, sequences
from stopclock.operators.features import (
    CONTINUOUS_FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoding,
    TrainingScope,
)
from stopclock.plans.prediction import score_events, train_and_evaluate
from stopclock.schemas import MART
from stopclock.settings import Settings
from stopclock.sources.models import load_model, save_model
from tests.building import parse_timestamp, parse_date, table, values

EVENTS_SCHEMA = {**MART, "trip_id": "string"}
LABELLED_EVENTS_SCHEMA = {**EVENTS_SCHEMA, "split": "string", "label": "int"}
SAMPLES_SCHEMA = {
    "event_id": "bigint",
    "split": "string",
    "label": "float",
    "features": "array<array<float>>",
    "route_id": "string",
}
UNSCALED_ENCODING = FeatureEncoding(
    ["rt_Bus"],
    dict.fromkeys(CONTINUOUS_FEATURES, 0.0),
    dict.fromkeys(CONTINUOUS_FEATURES, 1.0),
)
RAIN_FEATURE_INDEX = NUMERIC_FEATURES.index("rain")


def create_synthetic_samples(spark, split_sizes, effect_size=lambda split: 100):
    """Create samples whose label depends on the latest rain (buses only) and window mean rain."""
    rng = np.random.default_rng(7)
    rows = []
    for split in [split for split, size in split_sizes.items() for _ in range(size)]:
        window = np.zeros((12, len(NUMERIC_FEATURES) + 1))
        window[:, RAIN_FEATURE_INDEX], window[:, -1] = rng.normal(
            size=12
        ), rng.integers(2)
        signal = (
            window[-1, RAIN_FEATURE_INDEX] * window[-1, -1]
            + window[:, RAIN_FEATURE_INDEX].mean()
        )
        label = 60 + effect_size(split) * signal + rng.normal(0, 10)
        rows.append((len(rows), split, label, window.tolist()))
    return table(spark, SAMPLES_SCHEMA, rows)


@pytest.mark.parametrize(
    ("days", "sizes"), [(30, [25, 3, 2]), (20, [17, 2, 1]), (10, [9, 1, 0])]
)
def test_split_boundaries_are_inclusive(spark, days, sizes):
    dates = [parse_date("01-01") + timedelta(days=3 * day) for day in range(days)]
    split_col = TrainingScope([], dates, [], 1800).split().alias("split")
    splits = values(
        table(spark, {"date_iso": "date"}, list(zip(dates))).select(split_col), "split"
    )
    assert [splits.count(name) for name in ("train", "val", "test")] == sizes


def test_scope_selects_routes_before_and_dates_after_dropping_null_delays(spark):
    columns = (
        "route_id",
        "route_type",
        "weather_category",
        "date_iso",
        "delay_seconds",
    )
    rows = [
        ("c", "Suburban Railway", "Sunny", parse_date("10-06"), 5000),
        ("c", "Suburban Railway", "Rainy", parse_date("10-07"), None),
        ("a", "Bus", "Cloudy", parse_date("10-08"), -3),
        ("b", "Tram", "Rainy", parse_date("10-09"), 1),
    ]
    events_df = table(spark, EVENTS_SCHEMA, [dict(zip(columns, row)) for row in rows])
    scope = TrainingScope.of(events_df, Settings(model_routes=2))
    assert (sorted(scope.routes), scope.dates) == (
        ["a", "c"],
        [parse_date("10-06"), parse_date("10-08")],
    )
    assert scope.indicators == [
        "rt_Bus",
        "rt_Suburban Railway",
        "wc_Cloudy",
        "wc_Sunny",
    ]
    assert values(scope.labelled(events_df), "label") == [-3, 1800]


def test_scaling_fills_nulls_first_and_only_centres_constant_features(spark):
    train_df = table(
        spark,
        EVENTS_SCHEMA,
        [{"temp": temp, "humidity": 70} for temp in (None, 1.0, 2.0)],
    )
    holdout_df = table(spark, EVENTS_SCHEMA, [{"temp": 3.0, "humidity": 75}])
    scaled_df = FeatureEncoding.fit(train_df, []).with_scaled_features(
        train_df.union(holdout_df)
    )
    expected = [(-1.224745, 0), (0, 0), (1.224745, 0), (2.449490, 5)]
    np.testing.assert_allclose(
        values(scaled_df, "temp", "humidity"), expected, atol=1e-6
    )


def test_sequence_windows_match_brute_force_across_partitions_and_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(8)
    group_sizes = {
        ("hot", "train"): 300,
        ("hot", "val"): 14,
        ("short", "train"): 12,
        ("z", "test"): 13,
    }
    groups = [group for group, size in group_sizes.items() for _ in range(size)]
    times = [parse_timestamp("10-06 08:00")] * 4 + [
        parse_timestamp("10-06 07:00"),
        parse_timestamp("12-01 00:00"),
    ]
    events = [
        (*group, rng.choice(times), rng.choice("aZő"), str(rng.random()), i, i, i)
        for i, group in enumerate(groups)
    ]
    columns = (
        "route_id split scheduled_time trip_id stop_id event_id label temp".split()
    )
    labelled_df = table(
        session, LABELLED_EVENTS_SCHEMA, [dict(zip(columns, event)) for event in events]
    )
    indexed_df = sequences.with_sequence_index(labelled_df)

    expected = []
    for _, group in groupby(sorted(events), key=lambda event: event[:2]):
        ids = [event[-1] for event in group]
        for i in range(12, len(ids)):
            window = ids[i - 12 : i]
            expected.append((ids[i], ids[i], window, window))

    temps_col = transform(
        "features", lambda vector: vector[NUMERIC_FEATURES.index("temp")]
    )
    for block_rows in (5, 64):
        samples_df = sequences.build_route_sequences(
            indexed_df, UNSCALED_ENCODING, block_rows=block_rows
        )
        result_df = samples_df.withColumn("temps", temps_col)
        assert values(
            result_df, "event_id", "label", "window_event_ids", "temps"
        ) == sorted(expected)
    labels_df = sequences.build_sequence_labels(labelled_df)
    assert values(labels_df, "event_id", "label") == sorted(
        sample[:2] for sample in expected
    )


def test_model_learns_synthetic_signal_and_round_trips_through_storage(spark, tmp_path):
    samples_df = create_synthetic_samples(
        spark, {"train": 600, "val": 200, "test": 200}
    )
    training_run = model.train(samples_df, UNSCALED_ENCODING)
    save_model(spark, replace(training_run.model, weights=[0.0]), str(tmp_path))
    save_model(spark, training_run.model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert loaded_model == training_run.model

    predictions_df = evaluation.held_out_predictions(samples_df, loaded_model)
    model_metrics, baseline_metrics = values(
        evaluation.model_metrics(predictions_df, training_run.mean_label)
    )
    labels, residuals = np.array(values(predictions_df, "label", "residual")).T
    mse = np.mean(residuals**2)
    expected = (200, np.abs(residuals).mean(), np.sqrt(mse), 1 - mse / labels.var())
    assert model_metrics[1:] == pytest.approx(expected)
    assert np.sqrt(mse) < 12 < 60 < baseline_metrics[3]
    assert baseline_metrics[2:] == pytest.approx(
        values(evaluation.mean_baseline(samples_df))[0][3:]
    )


def test_training_is_independent_of_test_labels_and_partitioning(spark):
    samples_df = create_synthetic_samples(spark, {"train": 100, "test": 50})
    corrupted_label = when(col("split") == "test", lit(1e6).cast("float")).otherwise(
        col("label")
    )
    first_run = model.train(samples_df, UNSCALED_ENCODING)
    second_run = model.train(
        samples_df.withColumn("label", corrupted_label).repartition(3),
        UNSCALED_ENCODING,
    )
    np.testing.assert_allclose(
        first_run.model.weights, second_run.model.weights, atol=1e-8
    )


def test_early_stopping_keeps_best_epoch(spark):
    samples_df = create_synthetic_samples(
        spark, {"train": 300, "val": 100}, lambda split: 100 * (split == "train")
    )
    training_run = model.train(samples_df, UNSCALED_ENCODING)
    history = (
        evaluation.training_history(samples_df, training_run).orderBy("epoch").collect()
    )
    assert [(row.epoch, row.is_best) for row in history] == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert history[0].train_mse > history[1].train_mse > history[2].train_mse
    best_epoch = history[0]
    np.testing.assert_allclose(
        values(
            evaluation.fit_summary(samples_df, training_run), "samples", "mse", "mae"
        ),
        [
            (100, best_epoch.val_mse, best_epoch.val_mae),
            (300, best_epoch.train_mse, best_epoch.train_mae),
        ],
    )


def test_training_without_validation_runs_all_epochs_and_keeps_last(spark):
    samples_df = create_synthetic_samples(spark, {"train": 40})
    history_df = evaluation.training_history(
        samples_df, model.train(samples_df, UNSCALED_ENCODING)
    )
    expected = [(epoch, 0, None, None, epoch == 5) for epoch in range(1, 6)]
    assert (
        values(history_df, "epoch", "val_samples", "val_mse", "val_mae", "is_best")
        == expected
    )


def test_r2_is_null_for_constant_labels(spark):
    samples_df = table(
        spark, SAMPLES_SCHEMA, [(1, "train", 4.0), (2, "test", 0.1), (3, "test", 0.1)]
    )
    (actual,) = values(evaluation.mean_baseline(samples_df))
    assert actual == (1, 2, 4.0, pytest.approx(3.9), pytest.approx(3.9), None)


def test_saved_model_reproduces_evaluation_predictions(spark, tmp_path):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        timestamp = parse_timestamp("10-01 00:00") + timedelta(hours=2 * i)
        time_fields = {
            "scheduled_time": timestamp,
            "date_iso": timestamp.date(),
            "hour": timestamp.hour,
        }
        measures = {
            "delay_seconds": timestamp.hour * 10,
            "temp": rng.choice([None, 5.0, 20.0]),
        }
        rows.append(
            {
                "event_id": i,
                "route_id": "5",
                "is_weekend": False,
                **time_fields,
                **measures,
            }
        )
    events_df = table(spark, EVENTS_SCHEMA, rows)
    results = train_and_evaluate(events_df, str(tmp_path), Settings(sequence_steps=3))
    test_rows = values(results["predictions"])
    scored_rows = values(score_events(events_df, f"{tmp_path}/model"))
    assert (len(test_rows), len(scored_rows)) == (2 * 12 - 3, 300 - 3)
    assert scored_rows[-len(test_rows) :] == test_rows


def test_train_and_evaluate_returns_null_metrics_for_empty_input(spark, tmp_path):
    results = train_and_evaluate(
        table(spark, EVENTS_SCHEMA, []), str(tmp_path), learning_curves=True
    )
    assert (
        values(results["model_metrics"], "samples", "mae", "rmse", "r2")
        == [(0, *[None] * 3)] * 2
    )
    assert values(results["residual_analysis"]) == [(0, *[None] * 9)]
    for name in ("predictions", "residual_histogram", "training_history"):
        assert results[name].isEmpty()
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{tmp_path}/model")
