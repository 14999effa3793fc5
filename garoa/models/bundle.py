"""Save and load the forest bundle: trees, feature order, medians and threshold in one directory."""

import uuid
from dataclasses import asdict

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from garoa.models.classifiers import TreeModel
from garoa.models.preparation import FeatureStatistics
from garoa.sources import storage

_MANIFESTS_DIR = "manifests"


def save_bundle(spark: SparkSession, forest: TreeModel, path: str) -> None:
    """Save a fitted forest, atomically superseding any existing bundle.

    The trees are written to a new directory and the manifest pointing to it is published last, so
    forecasts keep using the intact previous bundle until the new one is complete.
    """
    manifest = {
        "trees": f"trees-{uuid.uuid4().hex}",
        "threshold": forest.threshold,
        "features": [asdict(feature) for feature in forest.features],
    }
    forest.classifier.save(f"{path}/{manifest['trees']}")
    storage.publish_manifest(spark, f"{path}/{_MANIFESTS_DIR}", manifest)


def load_bundle(spark: SparkSession, path: str) -> TreeModel:
    """Load the latest forest saved at ``path``, or raise ``FileNotFoundError`` if there is none."""
    manifest = storage.read_latest_manifest(spark, f"{path}/{_MANIFESTS_DIR}")
    if manifest is None:
        raise FileNotFoundError(f"model bundle not found at {path}")
    return TreeModel(
        features=tuple(
            FeatureStatistics(**feature) for feature in manifest["features"]
        ),
        classifier=RandomForestClassificationModel.load(f"{path}/{manifest['trees']}"),
        threshold=manifest["threshold"],
    )
