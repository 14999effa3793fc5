"""Out-of-time validation: each model is evaluated only on dates after its training period."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    last_day,
    lit,
    trunc,
    zeroifnull,
)
from pyspark.sql.types import StructType

from garoa.models.classifiers import RainModel, fit_boosted_variants, fit_logistic
from garoa.models.preparation import (
    HOLDOUT_START,
    TrainingSet,
    prepare_training,
    split_by_time,
)
from garoa.operators.metrics import compute_rounded_metrics
from garoa.operators.ordering import rank_report
from garoa.operators.relational import union_all
from garoa.schemas import DOUBLE, INT, LABEL, LONG, TEXT, build_schema
from garoa.session import run_concurrently, create_small_df

# Start of the validation period used for tuning, which ends where the holdout begins.
VALIDATION_START = date(2026, 6, 1)

_TRIAL_SCORES_SCHEMA = build_schema(trial=INT, probability=DOUBLE, label=INT)


class _EvaluationRun(NamedTuple):
    description: tuple
    model: RainModel
    test_rows: DataFrame


def _evaluate_runs(
    spark: SparkSession, runs: Sequence[_EvaluationRun], description_schema: StructType
) -> DataFrame:
    """Return each run's description, ``test_rows``, ``rain_rows``, ``roc_auc`` and ``f1``."""
    score_dfs = [
        run.model.score(run.test_rows).select(
            lit(run_id).alias("trial"), "probability", col(LABEL).alias("label")
        )
        for run_id, run in enumerate(runs)
    ]
    metrics_df = compute_rounded_metrics(
        union_all([create_small_df(spark, [], _TRIAL_SCORES_SCHEMA), *score_dfs]),
        ["trial"],
    )
    descriptions = [(*run.description, run_id) for run_id, run in enumerate(runs)]
    return (
        create_small_df(
            spark, descriptions, build_schema(description_schema, trial=INT)
        )
        .join(metrics_df, "trial", "left")
        .select(
            *description_schema.names,
            zeroifnull(col("positives") + col("negatives")).alias("test_rows"),
            zeroifnull("positives").alias("rain_rows"),
            "roc_auc",
            zeroifnull("f1").alias("f1"),
        )
    )


def compare_models(
    models: Mapping[str, RainModel], training_set: TrainingSet, holdout_df: DataFrame
) -> DataFrame:
    """Return the ROC AUC and F1 score of each named model on the holdout set."""
    runs = [
        _EvaluationRun((name, training_set.row_count), model, holdout_df)
        for name, model in models.items()
    ]
    description_schema = build_schema(model=TEXT, train_rows=LONG)
    return _evaluate_runs(holdout_df.sparkSession, runs, description_schema).drop(
        "rain_rows"
    )


def tune_boosting(
    gold: DataFrame,
    depths: Sequence[int] = (4, 6),
    learning_rates: Sequence[float] = (0.04, 0.1),
    validation_start: date = VALIDATION_START,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Grid search over tree depth and learning rate, and flag the best combination.

    The holdout set is never used. Ties are broken by lower depth, then lower learning rate.
    """
    spark = gold.sparkSession
    pre_holdout_df, _ = split_by_time(gold, holdout_start)
    train_df, validation_df = split_by_time(pre_holdout_df, validation_start)
    training_set = prepare_training(train_df)
    grid = list(product(depths, learning_rates))
    param_maps = [{"maxDepth": depth, "stepSize": rate} for depth, rate in grid]
    runs = [
        _EvaluationRun((*params, training_set.row_count), model, validation_df)
        for params, model in zip(grid, fit_boosted_variants(training_set, param_maps))
    ]
    report_df = _evaluate_runs(
        spark, runs, build_schema(max_depth=INT, learning_rate=DOUBLE, fit_rows=LONG)
    )
    return (
        rank_report(
            report_df, [desc_nulls_last("roc_auc"), "max_depth", "learning_rate"]
        )
        .withColumn("chosen", col("position") == 1)
        .withColumnRenamed("test_rows", "validation_rows")
        .drop("rain_rows", "position")
    )


def monthly_backtest(gold: DataFrame, num_months: int = 6) -> DataFrame:
    """Backtest the logistic baseline on each recent month, retraining on all earlier data.

    A month is skipped unless its training data contains both rainy and dry rows.
    """
    spark = gold.sparkSession
    month_starts_df = gold.select(trunc("date", "month").alias("start")).distinct()
    month_starts = [
        row.start for row in month_starts_df.orderBy(desc("start")).take(num_months)
    ]

    def train_for_month(month_start: date) -> _EvaluationRun | None:
        train_df, remaining_df = split_by_time(gold, month_start)
        training_set = prepare_training(train_df)
        if not training_set.has_both_labels:
            return None
        test_df = remaining_df.filter(col("date") <= last_day(lit(month_start)))
        return _EvaluationRun(
            (f"{month_start:%Y-%m}", training_set.row_count),
            fit_logistic(training_set),
            test_df,
        )

    runs = [
        run for run in run_concurrently(spark, train_for_month, month_starts) if run
    ]
    return _evaluate_runs(spark, runs, build_schema(month=TEXT, train_rows=LONG))
