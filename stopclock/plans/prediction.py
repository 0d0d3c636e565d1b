"""Delay prediction pipeline: train a model on the mart and evaluate it on held-out dates."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from stopclock.operators import evaluation
from stopclock.operators.model import TrainingResult, train
from stopclock.operators.sequences import build_scoring_samples, build_training_samples
from stopclock.plans.analysis import write_reports
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.models import load_model, save_model
from stopclock.sources.tables import Table

log = logging.getLogger(__name__)


def fit_delay_model(
    events: DataFrame, model_path: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, TrainingResult]:
    """Build samples from mart rows, train on them, and save the model from the best epoch."""
    samples, encoding = build_training_samples(events, settings)
    result = train(samples, encoding, settings)
    for epoch in result.epochs:
        log.info(
            "epoch %d: train mse %s, val mse %s",
            epoch.number,
            epoch.train_mse,
            epoch.val_mse,
        )
    if result.model:
        save_model(events.sparkSession, result.model, model_path)
    else:
        log.warning(
            "no route has enough training events for a sequence; no model was saved"
        )
    return samples, result


def train_and_evaluate(
    events: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    learning_curves: bool = False,
) -> dict[str, DataFrame]:
    """Write the trained model, test predictions, metrics and residual tables to ``output_dir``.

    ``learning_curves`` adds the ``training_history`` table, at the cost of a second full pass.
    """
    samples, result = fit_delay_model(events, f"{output_dir}/model", settings)
    predictions_table = Table(
        events.sparkSession, f"{output_dir}/predictions", evaluation.PREDICTIONS_SCHEMA
    )
    if not predictions_table.replace(
        evaluation.held_out_predictions(samples, result.model)
    ):
        log.warning(
            "nothing could be tested; the mart needs more than ten dates with events"
        )
    report_builders = {
        "model_metrics": partial(
            evaluation.model_metrics, mean_label=result.mean_label
        ),
        "residual_analysis": evaluation.residual_analysis,
        "residual_histogram": evaluation.residual_histogram,
    }
    if learning_curves:
        report_builders["training_history"] = lambda _: evaluation.training_history(
            samples, result
        )
    predictions = predictions_table.read()
    return {
        "predictions": predictions,
        **write_reports(predictions, report_builders, output_dir),
    }


def score_events(
    events: DataFrame, model_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each event that has a full lookback window, using the saved model and scaling."""
    model = load_model(events.sparkSession, model_path)
    samples = build_scoring_samples(
        events, model.encoding, replace(settings, sequence_steps=model.steps)
    )
    return evaluation.prediction_table(samples, model)
