"""Evaluate the delay model against the mean baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from stopclock.operators.features import TEST, TRAIN, VALIDATION
from stopclock.operators.model import (
    DelayModel,
    TrainingResult,
    best_epoch,
    predict_all,
)
from stopclock.operators.statistics import histogram
from stopclock.runtime.session import create_empty_df
from stopclock.schemas import Schema

PREDICTIONS_SCHEMA: Schema = {
    "event_id": "bigint",
    "route_id": "string",
    "label": "double",
    "prediction": "double",
    "residual": "double",
}

_HISTORY_SCHEMA: Schema = {
    "epoch": "int",
    "train_samples": "bigint",
    "val_samples": "bigint",
    "train_mse": "double",
    "train_mae": "double",
    "val_mse": "double",
    "val_mae": "double",
    "is_best": "boolean",
}


def _filter_splits(samples: DataFrame, *splits: str) -> DataFrame:
    return samples.filter(col("split").isin(*splits))


def _with_predictions(samples: DataFrame, model: DelayModel | None) -> DataFrame:
    """Add ``prediction`` and ``residual``. Returns an empty DataFrame if there is no model."""
    samples = samples.withColumn("label", col("label").cast("double"))
    if model is None:
        return samples.limit(0).withColumns(
            {"prediction": lit(0.0), "residual": lit(0.0)}
        )
    return model.predict(samples).withColumn(
        "residual", col("label") - col("prediction")
    )


def _error_metrics(prediction: Column) -> list[Column]:
    """Return aggregates for ``mae``, ``rmse`` and ``r2``; ``r2`` is null for constant labels."""
    error = col("label") - prediction
    mse = avg(error * error)
    r2 = when(F.min("label") < F.max("label"), 1 - try_divide(mse, var_pop("label")))
    return [avg(F.abs(error)).alias("mae"), sqrt(mse).alias("rmse"), r2.alias("r2")]


def mean_baseline(samples: DataFrame) -> DataFrame:
    """Evaluate the mean training label as a test set predictor, returning one row in two passes."""
    train_count, mean_label = (
        _filter_splits(samples, TRAIN).agg(count("*"), avg("label")).first()
    )
    prediction = lit(mean_label).cast("double")
    return _filter_splits(samples, TEST).agg(
        lit(train_count).cast("bigint").alias("train_samples"),
        count("*").alias("test_samples"),
        prediction.alias("prediction"),
        *_error_metrics(prediction),
    )


def fit_summary(samples: DataFrame, training: TrainingResult) -> DataFrame:
    """Compute training and validation errors for the baseline and the selected model."""
    scored_df = _with_predictions(
        _filter_splits(samples, TRAIN, VALIDATION), training.model
    )
    return scored_df.groupBy("split").agg(
        count("*").alias("samples"),
        avg((col("label") - lit(training.mean_label)) ** 2).alias("baseline_mse"),
        avg(col("residual") ** 2).alias("mse"),
        avg(F.abs("residual")).alias("mae"),
    )


def training_history(samples: DataFrame, training: TrainingResult) -> DataFrame:
    """Return the learning curves, one row per epoch, computing every epoch's MAE in one pass."""
    epochs = training.epochs
    if not epochs:
        return create_empty_df(samples.sparkSession, _HISTORY_SCHEMA)

    def get_epoch_loss(losses: list[float | None]) -> Column:
        return get(lit(losses).cast("array<double>"), "index")

    abs_error = F.abs(col("label") - col("prediction"))
    split_filters = {split: col("split") == split for split in (TRAIN, VALIDATION)}
    return (
        _filter_splits(samples, *split_filters)
        .select(
            "split",
            "label",
            predict_all([epoch.model for epoch in epochs]).alias("all"),
        )
        .select("split", "label", posexplode("all").alias("index", "prediction"))
        .groupBy("index")
        .agg(
            *(
                count_if(cond).alias(f"{split}_samples")
                for split, cond in split_filters.items()
            ),
            *(
                avg(when(cond, abs_error)).alias(f"{split}_mae")
                for split, cond in split_filters.items()
            ),
        )
        .withColumns(
            {
                "epoch": col("index") + 1,
                "train_mse": get_epoch_loss([epoch.train_mse for epoch in epochs]),
                "val_mse": get_epoch_loss([epoch.val_mse for epoch in epochs]),
                "is_best": col("index") + 1 == best_epoch(epochs).number,
            }
        )
        .select(*_HISTORY_SCHEMA)
    )


def prediction_table(samples: DataFrame, model: DelayModel | None) -> DataFrame:
    """Return the label, prediction and residual for each sample."""
    return _with_predictions(samples, model).select(*PREDICTIONS_SCHEMA)


def held_out_predictions(samples: DataFrame, model: DelayModel | None) -> DataFrame:
    """Return the :func:`prediction_table` for the test split."""
    return prediction_table(_filter_splits(samples, TEST), model)


def model_metrics(predicted: DataFrame, mean_label: float | None) -> DataFrame:
    """Compute error metrics for the ``mean_baseline`` and ``learned`` models in one pass."""
    predictions = {
        "mean_baseline": lit(mean_label).cast("double"),
        "learned": col("prediction"),
    }
    metric_structs = (
        struct(
            lit(name).alias("model"),
            count("*").alias("samples"),
            *_error_metrics(prediction),
        )
        for name, prediction in predictions.items()
    )
    return predicted.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def residual_analysis(predicted: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the labels, predictions and residuals."""
    summary_aggs = (
        agg_fn(column).alias(f"{column}_{name}")
        for column in ("label", "prediction")
        for name, agg_fn in (("min", F.min), ("max", F.max), ("mean", avg))
    )
    return predicted.agg(
        count("*").alias("samples"),
        *summary_aggs,
        avg("residual").alias("residual_mean"),
        stddev_pop("residual").alias("residual_std"),
        sqrt(avg(col("residual") ** 2)).alias("rmse"),
    )


def residual_histogram(predicted: DataFrame, bins: int = 60) -> DataFrame:
    """Compute a histogram of the unclipped residuals. Scans ``predicted`` twice."""
    residuals = predicted.selectExpr("residual AS value", "1 AS count")
    bin_counts = histogram(residuals, bins).withColumnRenamed("count", "samples")
    return bin_counts.withColumn("total_samples", expr("sum(samples) OVER ()"))
