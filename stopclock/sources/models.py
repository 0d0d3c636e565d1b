"""Save and load delay models as versioned JSON files. The highest version is the current model."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from stopclock.operators.features import FeatureEncoding
from stopclock.operators.model import DelayModel
from stopclock.runtime.folders import Folder


def save_model(spark: SparkSession, model: DelayModel, path: str) -> None:
    """Save the model weights, feature order and scaling statistics as a new version."""
    folder = Folder(spark, path)
    version = (
        max((int(name.removesuffix(".json")) for name in folder.names()), default=0) + 1
    )
    payload = {"feature_order": model.encoding.feature_order, **asdict(model)}
    folder.publish_text(f"{version:09d}.json", json.dumps(payload, indent=1))


def load_model(spark: SparkSession, path: str) -> DelayModel:
    """Load the latest model version."""
    folder = Folder(spark, path)
    file_names = folder.names()
    if not file_names:
        raise FileNotFoundError(f"no model has been saved under {path}")
    payload = json.loads(folder.read_text(file_names[-1]))
    encoding = FeatureEncoding(**payload["encoding"])
    if encoding.feature_order != payload["feature_order"]:
        raise ValueError(f"the model under {path} was trained on other features")
    return DelayModel(encoding, payload["steps"], payload["weights"])
