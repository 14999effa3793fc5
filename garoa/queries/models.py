"""Queries that prepare features, fit the rain classifiers and generate forecasts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from garoa.models import classifiers, preparation, validation
from garoa.models.classifiers import RainModel
from garoa.models.preparation import TrainingSet
from garoa.operators.distributions import approx_medians
from garoa.plans import forecasting, serving, training
from garoa.plans.lake import Lake
from garoa.plans.publishing import publish_gold
from garoa.plans.refresh import seed_silver
from garoa.queries.gold import (
    LOAD_ORDER,
    backfill_lake,
    gold_rows,
    build_refreshed_lake,
)
from garoa.schemas import FEATURES, LABEL, STATION_DAY_KEY
from garoa.sources.tables import read_table


def materialize_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build gold from the daily table and write it to ``lake`` or a temporary lake.

    Gold is materialized because training reads it multiple times.
    """
    return (lake or Lake.temporary(spark)).gold.write_parquet(
        gold_rows(spark, data_dir)
    )


def build_lake_with_model(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake containing gold and a random forest trained on it."""
    lake = Lake.temporary(spark)
    training.export_forest(materialize_gold(spark, data_dir, lake), lake)
    return lake


def _prepare_training_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    train, holdout = preparation.split_by_time(materialize_gold(spark, data_dir))
    return preparation.prepare_training(train), holdout


def _score_holdout(
    spark: SparkSession, data_dir: str, fit_model: Callable[[TrainingSet], RainModel]
) -> DataFrame:
    training_set, holdout = _prepare_training_and_holdout(spark, data_dir)
    predictions = fit_model(training_set).score(holdout)
    return predictions.select(
        *LOAD_ORDER, *STATION_DAY_KEY, LABEL, "probability", "will_rain"
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the training set and the later holdout set."""
    return preparation.split_summary(gold_rows(spark, data_dir))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training median, and its mean and scale after median imputation."""
    training_set, _ = _prepare_training_and_holdout(spark, data_dir)
    return preparation.statistics_table(spark, training_set.features)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature medians over the training set in a single pass."""
    train, _ = preparation.split_by_time(gold_rows(spark, data_dir))
    return approx_medians(train, FEATURES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, standardised features and the label for every gold row."""
    return preparation.feature_matrix(
        materialize_gold(spark, data_dir), keep=LOAD_ORDER
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline and return its standardised coefficients."""
    training_set, _ = _prepare_training_and_holdout(spark, data_dir)
    return classifiers.fit_logistic(training_set).coefficients(spark)


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the logistic regression baseline."""
    return _score_holdout(spark, data_dir, classifiers.fit_logistic)


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the random forest."""
    return _score_holdout(spark, data_dir, classifiers.fit_forest)


def boosted_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the gradient-boosted trees."""
    return _score_holdout(spark, data_dir, classifiers.fit_boosted)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by random forest feature importance."""
    training_set, _ = _prepare_training_and_holdout(spark, data_dir)
    return classifiers.fit_forest(training_set).ranked_features(spark)


def boosted_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features of the gradient-boosted trees."""
    training_set, _ = _prepare_training_and_holdout(spark, data_dir)
    return classifiers.fit_boosted(training_set).top_features(spark)


def boosted_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four gradient boosting hyperparameter sets on the month before the holdout."""
    return validation.tune_boosting(materialize_gold(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic baseline on the last six months, retraining for each month."""
    return validation.monthly_backtest(materialize_gold(spark, data_dir))


def train_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers, compare them on the holdout and save the random forest."""
    lake = Lake.temporary(spark)
    return training.train_and_export(materialize_gold(spark, data_dir, lake), lake)


def trained_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers and report their holdout metrics for dry and rainy days."""
    lake = Lake.temporary(spark)
    return training.train_and_report(materialize_gold(spark, data_dir, lake), lake)


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly ingested days with the saved random forest and compare with actual outcomes."""
    lake = build_refreshed_lake(spark, data_dir, build_lake_with_model(spark, data_dir))
    return forecasting.verify_forecasts(spark, lake)


def lake_update_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and backfill a published lake, then publish, retrain and forecast from its gold."""
    lake = Lake.temporary(spark)
    publish_gold(materialize_gold(spark, data_dir, lake), lake)
    backfill_lake(spark, data_dir, build_refreshed_lake(spark, data_dir, lake))
    return serving.serve_current_gold(spark, lake)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between newly ingested days and the training set, per source and feature."""
    return serving.compute_feature_drift(
        gold_rows(spark, data_dir), build_refreshed_lake(spark, data_dir)
    )


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecast request with the saved random forest and return nested responses."""
    lake = build_lake_with_model(spark, data_dir)
    requests = read_table(spark, data_dir, "forecast_requests")
    return forecasting.write_forecast_responses(requests, lake.gold.read(spark), lake)


def daily_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into silver and forecast tomorrow's rain for every station."""
    lake = build_lake_with_model(spark, data_dir)
    seed_silver(read_table(spark, data_dir, "weather_daily"), lake)
    feed = read_table(spark, data_dir, "hourly_readings")
    return forecasting.run_daily_forecast(
        feed, read_table(spark, data_dir, "stations"), lake
    )
