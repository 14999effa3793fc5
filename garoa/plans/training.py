"""Jobs that train models on a stored gold table and export the random forest for forecasting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from garoa.models.bundle import save_bundle
from garoa.models.classifiers import RainModel, fit_boosted, fit_forest, fit_logistic
from garoa.models.preparation import (
    HOLDOUT_START,
    TrainingSet,
    prepare_training,
    split_by_time,
)
from garoa.models.validation import compare_models
from garoa.operators.features import drop_unlabelled
from garoa.operators.metrics import classification_report
from garoa.operators.relational import union_all
from garoa.plans.lake import Lake
from garoa.schemas import LABEL
from garoa.session import run_concurrently

MODEL_TRAINERS = {
    "logistic": fit_logistic,
    "forest": fit_forest,
    "boosted": fit_boosted,
}
EXPORTED_MODEL = "forest"


def train_and_export(
    gold: DataFrame,
    lake: Lake,
    cutoff: date = HOLDOUT_START,
    *,
    labelled_only: bool = False
) -> DataFrame:
    """Fit all three models on the rows before ``cutoff`` and compare them on the holdout set.

    The random forest is always exported, regardless of scores, to keep forecast behavior consistent
    across training runs. ``labelled_only`` drops rows whose next-day outcome is unknown. Also
    writes the same reports as :func:`train_and_report` for the fitted models.
    """
    spark = gold.sparkSession
    train, holdout = split_by_time(
        drop_unlabelled(gold) if labelled_only else gold, cutoff
    )
    training_set = prepare_training(train)
    models = _fit_all(training_set)
    _write_reports(models, holdout, lake)
    save_bundle(spark, models[EXPORTED_MODEL], lake.bundle)
    report = compare_models(models, training_set, holdout)
    return report.withColumn("exported", col("model") == EXPORTED_MODEL)


def train_and_report(
    gold: DataFrame, lake: Lake, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Fit all three models and write evaluation reports without changing the saved bundle.

    Returns each model's precision, recall and F1 per class on the holdout, as written to the lake.
    Also writes the random forest's feature importances and the boosted trees' top features.
    """
    train, holdout = split_by_time(gold, cutoff)
    return _write_reports(_fit_all(prepare_training(train)), holdout, lake)


def export_forest(gold: DataFrame, lake: Lake, cutoff: date = HOLDOUT_START) -> None:
    """Save the same bundle as :func:`train_and_export`, without fitting the other two models."""
    train, _ = split_by_time(gold, cutoff)
    save_bundle(gold.sparkSession, fit_forest(prepare_training(train)), lake.bundle)


def _fit_all(training_set: TrainingSet) -> dict[str, RainModel]:
    models = run_concurrently(
        training_set.rows.sparkSession,
        lambda fit: fit(training_set),
        MODEL_TRAINERS.values(),
    )
    return dict(zip(MODEL_TRAINERS, models))


def _write_reports(
    models: dict[str, RainModel], holdout: DataFrame, lake: Lake
) -> DataFrame:
    spark = holdout.sparkSession

    def write_report(name: str, report: DataFrame) -> DataFrame:
        report.write.parquet(lake.model_report(name), mode="overwrite")
        return spark.read.schema(report.schema).parquet(lake.model_report(name))

    write_report("forest_importances", models["forest"].ranked_features(spark))
    write_report("boosted_top_features", models["boosted"].top_features(spark))
    label = col(LABEL).alias("label")
    scores = union_all(
        model.score(holdout).select(lit(name).alias("model"), "probability", label)
        for name, model in models.items()
    )
    return write_report("classes", classification_report(scores, ["model"]))
