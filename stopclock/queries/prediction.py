"""Queries for each step of the prediction pipeline, from route selection to evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.operators import evaluation, features, sequences
from stopclock.operators.features import (
    CONTINUOUS_FEATURES,
    TRAIN,
    FeatureEncoding,
    TrainingScope,
)
from stopclock.plans import prediction as jobs
from stopclock.runtime.scratch import materialize, scratch_path
from stopclock.sources.dataset import Dataset


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).delay_events()


def _load_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _load_events(spark, data_dir)
    return TrainingScope.of(events).labelled(events)


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 routes by event count. The model is limited to these routes."""
    return features.busiest_routes(_load_events(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clipped label and unscaled features for events on the busiest routes."""
    return features.feature_table(_load_events(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot features for transport mode and weather category, in a fixed order."""
    return features.one_hot_features(_load_labelled_events(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each date to the training, validation or test split."""
    return features.temporal_split(_load_labelled_events(spark, data_dir))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each continuous feature on the training split."""
    return features.scaler_statistics(
        _load_labelled_events(spark, data_dir).filter(col("split") == TRAIN)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the continuous features of all splits using the training statistics."""
    events = _load_labelled_events(spark, data_dir)
    encoding = FeatureEncoding.fit(events.filter(col("split") == TRAIN), indicators=())
    return encoding.with_scaled_features(events).select(
        "event_id", "split", *CONTINUOUS_FEATURES
    )


def route_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 12-step feature windows per route, each labelled with the next event's delay."""
    samples, _ = sequences.build_training_samples(_load_events(spark, data_dir))
    return samples


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline that always predicts the mean training delay."""
    return evaluation.mean_baseline(
        sequences.build_sequence_labels(_load_labelled_events(spark, data_dir))
    )


def fit_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, and return its training and validation errors."""
    samples, result = jobs.fit_delay_model(
        _load_events(spark, data_dir), scratch_path(spark)
    )
    return evaluation.fit_summary(samples, result)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, and return its error metrics per epoch."""
    samples, result = jobs.fit_delay_model(
        _load_events(spark, data_dir), scratch_path(spark)
    )
    return evaluation.training_history(samples, result)


def predict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, and predict the delay for every test sequence."""
    samples, result = jobs.fit_delay_model(
        _load_events(spark, data_dir), scratch_path(spark)
    )
    return evaluation.held_out_predictions(samples, result.model)


def residual_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias and spread of test residuals, and the actual and predicted delay ranges."""
    return evaluation.residual_analysis(predict_delays(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 60-bin histogram of the test residuals."""
    return evaluation.residual_histogram(materialize(predict_delays(spark, data_dir)))


def train_and_evaluate_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, and return test metrics for the baseline and the trained model."""
    return jobs.train_and_evaluate(_load_events(spark, data_dir), scratch_path(spark))[
        "model_metrics"
    ]
