"""A model that predicts a route's next delay from the features of the preceding events.

The model is linear in the latest step of a window, the window's mean, and the interactions between
transport mode and the latest conditions. Each epoch fits a ridge regression to the residuals of the
previous epochs, so early stopping controls how closely the model fits the training data.

Under squared error, every epoch and its loss can be computed from the Gram matrix of the inputs and
the label. Spark aggregates it in a single pass, regardless of the number of epochs; MLlib's
regressors do not support warm starts and would need several passes per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from stopclock.operators.features import (
    INDICATOR_PREFIXES,
    TRAIN,
    VALIDATION,
    FeatureEncoding,
)
from stopclock.settings import DEFAULTS, Settings

# The features whose effect on the delay may differ between transport modes.
MODE_CONDITIONS = (
    "hour_sin",
    "hour_cos",
    "rain",
    "is_weekend",
    "is_rush_hour",
    "rain_x_rush",
    "wc_Rainy",
)
RIDGE_PENALTY = 0.02


def _input_builder(encoding: FeatureEncoding) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that converts windows to a design matrix, intercept column first.

    It is a closure over plain values, so executors can run it without this package.
    """
    names = encoding.feature_order
    mode_indices = [
        i
        for i, name in enumerate(names)
        if name.startswith(INDICATOR_PREFIXES["route_type"])
    ]
    condition_indices = [i for i, name in enumerate(names) if name in MODE_CONDITIONS]
    weekend_index = names.index("is_weekend")
    rush_hour_index = names.index("is_rush_hour")

    def build_inputs(windows: pa.Array) -> np.ndarray:
        batch_size = len(windows)
        steps = (
            windows.flatten().flatten().to_numpy().reshape(batch_size, -1, len(names))
        )
        latest = steps[:, -1].astype(float)
        interactions = (
            latest[:, mode_indices, None] * latest[:, None, condition_indices]
        ).reshape(batch_size, -1)
        weekend_rush = latest[:, weekend_index] * latest[:, rush_hour_index]
        mean = steps.mean(axis=1, dtype=float)
        inputs = np.column_stack(
            [np.ones(batch_size), latest, mean, interactions, weekend_rush]
        )
        inputs[~np.isfinite(inputs)] = 0.0
        return inputs

    return build_inputs


@dataclass(frozen=True)
class DelayModel:
    """Model weights, with the feature encoding and window length used in training."""

    encoding: FeatureEncoding
    steps: int
    weights: Sequence[float]

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add each sample's ``prediction`` in seconds."""
        return samples.withColumn("prediction", predict_all([self])[0])


def predict_all(models: Sequence[DelayModel]) -> Column:
    """Return an array of predictions from ``features`` for models that share an encoding."""
    build_inputs = _input_builder(models[0].encoding)
    weights = np.array([model.weights for model in models])

    @arrow_udf("array<double>")
    def predict(windows: pa.Array) -> pa.Array:
        # Unlike BLAS, einsum sums every row in the same order, so equal windows get equal results.
        values = np.einsum("ij,kj->ik", build_inputs(windows), weights).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(weights)), values
        )

    return predict("features")


def _compute_gram_matrices(
    samples: DataFrame, encoding: FeatureEncoding
) -> dict[str, np.ndarray]:
    """Compute the Gram matrix of the inputs and the label for the training and validation splits.

    Each task computes partial matrices and Spark sums them element-wise. Their size depends only
    on the number of features.
    """
    build_inputs = _input_builder(encoding)
    splits = (TRAIN, VALIDATION)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = np.column_stack([build_inputs(batch["features"]), batch["label"]])
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            for split, subset in zip(
                splits, (rows[is_training], rows[~is_training]), strict=True
            ):
                if len(subset):
                    gram_matrices[split] = (
                        gram_matrices.get(split, 0) + subset.T @ subset
                    )
        for split, gram in gram_matrices.items():
            yield pa.record_batch({"split": [split], "sums": [gram.ravel()]})

    entries = (
        samples.where(col("split").isin(*splits))
        .select((col("split") == TRAIN).alias("is_training"), "features", "label")
        .mapInArrow(aggregate_partition, "split string, sums array<double>")
        .select("split", posexplode("sums").alias("cell", "sum"))
        .groupBy("split", "cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .to_pandas()
    )
    by_split = entries.sort_values("cell").groupby("split")["sum"]
    return {
        split: sums.to_numpy().reshape(math.isqrt(len(sums)), -1)
        for split, sums in by_split
    }


def _mean_squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1.0)
    return max(float(augmented_weights @ gram @ augmented_weights / gram[0, 0]), 0.0)


def _update_weights(gram: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Add a ridge fit of the residuals to the weights. The intercept is not penalised."""
    xtx = gram[:-1, :-1] / gram[0, 0]
    xty = gram[:-1, -1] / gram[0, 0]
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (len(weights) - 1))
    return weights + np.linalg.solve(xtx + penalty, xty - xtx @ weights)


@dataclass(frozen=True)
class Epoch:
    """The model after one epoch, and its losses. ``val_mse`` is None without validation samples."""

    number: int
    model: DelayModel
    train_mse: float
    val_mse: float | None


def best_epoch(epochs: Sequence[Epoch]) -> Epoch:
    """Return the first epoch with the lowest validation loss, or the last without validation."""
    if epochs[-1].val_mse is None:
        return epochs[-1]
    return min(epochs, key=lambda epoch: epoch.val_mse)


@dataclass(frozen=True)
class TrainingResult:
    """The completed epochs and the mean training label, which serves as the baseline."""

    epochs: Sequence[Epoch] = ()
    mean_label: float | None = None

    @property
    def model(self) -> DelayModel | None:
        """The model of the best epoch; None if there were no training samples."""
        return best_epoch(self.epochs).model if self.epochs else None


def train(
    samples: DataFrame, encoding: FeatureEncoding, settings: Settings = DEFAULTS
) -> TrainingResult:
    """Train the model with early stopping on validation loss. Test samples are not used."""
    gram_matrices = _compute_gram_matrices(samples, encoding)
    if TRAIN not in gram_matrices:
        return TrainingResult()
    epochs: list[Epoch] = []
    weights = np.zeros(len(gram_matrices[TRAIN]) - 1)
    for epoch_number in range(1, settings.max_epochs + 1):
        weights = _update_weights(gram_matrices[TRAIN], weights)
        losses = {
            split: _mean_squared_error(gram_matrices[split], weights)
            for split in gram_matrices
        }
        model = DelayModel(encoding, settings.sequence_steps, weights.tolist())
        epochs.append(Epoch(epoch_number, model, losses[TRAIN], losses.get(VALIDATION)))
        if epoch_number - best_epoch(epochs).number >= settings.patience:
            break
    return TrainingResult(
        epochs, float(gram_matrices[TRAIN][0, -1] / gram_matrices[TRAIN][0, 0])
    )
