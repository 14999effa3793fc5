"""Queries that evaluate models from a log of predicted rain probabilities and observed labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from garoa.operators import metrics
from garoa.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def threshold_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the decision threshold to each probability to get the published binary forecast."""
    return metrics.with_decision(_read_scores(spark, data_dir)).drop(
        "probability", "label"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.compute_metrics(_read_scores(spark, data_dir), ["model"]).drop("f1")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC without sorting the scores."""
    return metrics.approx_roc_auc(_read_scores(spark, data_dir), ["model"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by ROC AUC and report their F1 for the rain class."""
    return metrics.build_leaderboard(_read_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true positives, false positives, false negatives and true negatives."""
    return metrics.confusion_counts(_read_scores(spark, data_dir), ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, with accuracy and averages."""
    return metrics.classification_report(_read_scores(spark, data_dir), ["model"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and F1 at every threshold from 0% to 100%."""
    return metrics.threshold_sweep(_read_scores(spark, data_dir), ["model"])


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed rain rate per model in ten equal-width probability bins."""
    return metrics.compute_calibration(_read_scores(spark, data_dir), ["model"])


def station_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and F1 per station and model to show where forecasts underperform."""
    station_metrics = metrics.compute_metrics(
        _read_scores(spark, data_dir), ["station_id", "model"]
    )
    row_count = (col("positives") + col("negatives")).alias("row_count")
    return station_metrics.select(
        "station_id", "model", row_count, "positives", "roc_auc", "f1"
    )
