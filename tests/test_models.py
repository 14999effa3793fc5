"""Feature preparation and classifiers, checked against reference solutions and holdout data."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, desc, lit, when

from garoa.models import classifiers, preparation, validation
from garoa.models.bundle import load_bundle
from garoa.plans.training import train_and_export
from garoa.queries import models
from garoa.schemas import FEATURES, LABEL
from tests import by_hand
from tests.builders import day, synthetic_gold
from tests.compare import assert_same_rows, records, tuples

CUTOFF = day(150)


def frame(df):
    return df.toArrow().to_pandas(date_as_object=False)


@pytest.fixture(scope="module")
def planted(spark):
    return synthetic_gold(spark)


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return models.materialize_gold(spark, data_dir)


@pytest.fixture(scope="module")
def training(gold):
    return preparation.prepare_training(preparation.split_by_time(gold)[0])


@pytest.fixture(scope="module")
def optimum(training):
    return by_hand.Logistic(frame(training.rows))


def test_statistics_are_computed_after_imputation_and_skip_all_null_features(spark):
    values = "VALUES (1D), (2D), (3D), (10D), (NULL) AS t(x)"
    df = spark.sql(
        f"SELECT x, 0.1D AS flat, double(NULL) AS absent, 1 AS {LABEL} FROM {values}"
    )
    varying, constant = preparation.prepare_training(
        df, ["absent", "x", "flat"]
    ).features
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert (varying.position, varying.missing_count, varying.median) == (2, 1, 2.5)
    assert (varying.mean, varying.scale) == pytest.approx(
        (imputed.mean(), imputed.std())
    )
    assert (constant.median, constant.mean, constant.scale) == (0.1, 0.1, 1.0)


def test_holdout_rows_do_not_leak_into_training(planted):
    in_holdout = col("date") >= CUTOFF
    base_df = planted.withColumn("altitude", when(in_holdout, col("altitude")))
    shifted_temp = when(in_holdout, 99.0).otherwise(col("temp_avg"))
    shifted_df = base_df.withColumn("temp_avg", shifted_temp)
    base_matrix = preparation.feature_matrix(base_df, ["record_id"], CUTOFF)
    shifted_matrix = preparation.feature_matrix(shifted_df, ["record_id"], CUTOFF)
    assert_same_rows(
        base_matrix.where("split = 'train'"), shifted_matrix.where("split = 'train'")
    )
    assert base_matrix.where("altitude IS NOT NULL OR temp_avg IS NULL").isEmpty()


def test_logistic_coefficients_converge_to_reference_optimum(spark, data_dir, optimum):
    coefficients = dict(tuples(models.fit_logistic(spark, data_dir)))
    weights = np.array([coefficients.pop(term) for term in (*FEATURES, "intercept")])
    assert not coefficients
    assert optimum.objective(weights) == pytest.approx(
        optimum.objective(optimum.weights), rel=1e-8
    )


def test_logistic_scores_match_reference(spark, data_dir, gold, optimum):
    scored = frame(models.logistic_holdout_scores(spark, data_dir).orderBy("record_id"))
    holdout = frame(preparation.split_by_time(gold)[1].orderBy("record_id"))
    assert scored.probability.to_numpy() == pytest.approx(
        optimum.probabilities(holdout), abs=1e-4
    )
    assert (scored.will_rain == (scored.probability >= 0.3)).all()


@pytest.mark.parametrize("constant", [False, True])
def test_logistic_fit_handles_fewer_rows_than_features(planted, constant):
    df = planted.where("record_id < 3").withColumn(
        LABEL, (col("record_id") % 2).cast("int")
    )
    df = df.withColumns(dict.fromkeys(FEATURES if constant else [], lit(2.5)))
    model = classifiers.fit_logistic(preparation.prepare_training(df))
    reference = by_hand.Logistic(frame(df))
    assert [*model.weights, model.intercept] == pytest.approx(
        reference.weights, abs=1e-4
    )


def test_fit_with_single_class_or_empty_training_data(planted):
    only_dry = preparation.prepare_training(planted.where(col(LABEL) == 0))
    with pytest.raises(ValueError, match="both rainy and dry"):
        classifiers.fit_logistic(only_dry)
    forest = classifiers.fit_forest(only_dry, numTrees=2)
    assert tuples(forest.score(planted).select("probability").distinct()) == [(0.0,)]
    with pytest.raises(ValueError, match="no training rows"):
        classifiers.fit_forest(preparation.prepare_training(planted.limit(0)))


@pytest.mark.parametrize(
    ("fit", "trees", "depth"),
    [(classifiers.fit_forest, 150, 6), (classifiers.fit_boosted, 120, 4)],
)
def test_tree_models_generalize_to_holdout(
    spark, gold, training, optimum, fit, trees, depth
):
    model = fit(training)
    depths = [tree.depth for tree in model.classifier.trees]
    assert (len(depths), max(depths)) == (trees, depth)

    holdout = frame(model.score(preparation.split_by_time(gold)[1]))
    labels = holdout[LABEL]
    base_rate = training.rain_rows / training.row_count
    baseline = by_hand.roc_auc(optimum.probabilities(holdout), labels)
    assert by_hand.roc_auc(holdout.probability, labels) == pytest.approx(
        baseline, abs=0.05
    )
    assert by_hand.log_loss(holdout.probability, labels) < by_hand.log_loss(
        base_rate, labels
    )

    importances = dict(tuples(model.importances(spark)))
    assert min(importances.values()) >= 0 and sum(
        importances.values()
    ) == pytest.approx(1)
    correlations = np.corrcoef(optimum.inputs[:, :-1].T, optimum.labels)[-1, :-1]
    assert (
        FEATURES[np.abs(correlations).argmax()]
        in sorted(importances, key=importances.get)[-3:]
    )
    ranked = list(
        enumerate(sorted(importances, key=lambda name: (-importances[name], name)), 1)
    )
    assert tuples(model.ranked_features(spark), "position", "feature") == ranked
    assert tuples(model.top_features(spark), "position", "feature") == ranked[:15]


def test_forest_is_independent_of_partitioning_and_row_order(planted):
    def fit_and_score(df):
        forest = classifiers.fit_forest(preparation.prepare_training(df), numTrees=5)
        return tuples(forest.score(planted), "record_id", "probability")

    assert fit_and_score(planted.repartition(5)) == fit_and_score(
        planted.orderBy(desc("temp_max"))
    )


def test_tree_models_are_independent_of_cluster_size(planted, monkeypatch):
    for setting in ("_FOREST_TASK_ROWS", "_BOOSTING_TASK_ROWS"):
        monkeypatch.setattr(classifiers, setting, (300, 1000))
    training = preparation.prepare_training(planted)

    def fit_and_score(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = classifiers.fit_forest(training, numTrees=5)
        *_, boosted = classifiers.fit_boosted_variants(
            training, [{"maxIter": 3}] * (cores // 2)
        )
        return [
            tuples(model.score(planted), "record_id", "probability")
            for model in (forest, boosted)
        ]

    for small_cluster_scores, large_cluster_scores in zip(
        fit_and_score(2), fit_and_score(6)
    ):
        assert np.allclose(
            small_cluster_scores, large_cluster_scores, rtol=0, atol=1e-12
        )


def test_training_learns_synthetic_signal_and_exports_evaluated_forest(
    spark, lake, planted
):
    report = {
        row.pop("model"): row
        for row in records(train_and_export(planted, lake, CUTOFF))
    }
    train, holdout = preparation.split_by_time(planted, CUTOFF)
    assert report.keys() == {"logistic", "forest", "boosted"}
    for name, row in report.items():
        assert (row["train_rows"], row["test_rows"]) == (train.count(), holdout.count())
        assert row["roc_auc"] > 0.85 and row["exported"] == (name == "forest")

    rescored = frame(load_bundle(spark, lake.bundle).score(holdout))
    for name, metric_fn in {"roc_auc": by_hand.roc_auc, "f1": by_hand.f1}.items():
        expected = metric_fn(rescored.probability, rescored[LABEL])
        assert report["forest"][name] == pytest.approx(expected, abs=5.1e-5)

    class_report = spark.read.parquet(lake.model_report("classes"))
    assert class_report.count() == 15
    for name, f1, support in tuples(
        class_report.where("line = 'Chuva'"), "model", "f1", "support"
    ):
        assert f1 == pytest.approx(report[name]["f1"], abs=5.1e-5)
        assert support == rescored[LABEL].sum()
    for name, size in {"forest_importances": 22, "boosted_top_features": 15}.items():
        ranked = tuples(
            spark.read.parquet(lake.model_report(name)), "position", "feature"
        )
        assert (len(ranked), ranked[0]) == (size, (1, "pressure_change_24h"))


def test_tuning_selects_hyperparameters_on_validation_set_only(planted):
    periods = {"validation_start": day(120), "holdout_start": CUTOFF}
    report = records(validation.tune_boosting(planted, [0, 1], [0.04, 0.1], **periods))
    sizes = frame(planted).date.pipe(
        lambda d: ((d < "2026-04-30").sum(), (d < "2026-05-30").sum())
    )
    assert {(r["fit_rows"], r["fit_rows"] + r["validation_rows"]) for r in report} == {
        sizes
    }
    best = min(
        report,
        key=lambda row: (-row["roc_auc"], row["max_depth"], row["learning_rate"]),
    )
    assert [row for row in report if row["chosen"]] == [best]
    assert len(report) == 4 and best["max_depth"] == 1 and best["roc_auc"] > 0.85


def test_tuned_boosting_auc_is_close_to_logistic_reference(gold):
    report = records(validation.tune_boosting(gold))
    grid = sorted((row["max_depth"], row["learning_rate"]) for row in report)
    assert grid == [(4, 0.04), (4, 0.1), (6, 0.04), (6, 0.1)]
    gold_pdf = frame(gold)
    june = gold_pdf[gold_pdf.date.dt.strftime("%Y-%m") == "2026-06"]
    reference_probs = by_hand.Logistic(
        gold_pdf[gold_pdf.date < "2026-06-01"]
    ).probabilities(june)
    (best_auc,) = (row["roc_auc"] for row in report if row["chosen"])
    assert best_auc == pytest.approx(
        by_hand.roc_auc(reference_probs, june[LABEL]), abs=0.05
    )


def test_backtest_matches_reference_monthly_refit(gold):
    gold_pdf = frame(gold)
    months = gold_pdf.date.dt.strftime("%Y-%m")
    expected = []
    for month in sorted(months.unique())[-6:]:
        train = gold_pdf[months < month]
        test = gold_pdf[months == month]
        scored = by_hand.Logistic(train).probabilities(test), test[LABEL]
        metrics = [
            pytest.approx(fn(*scored), abs=0.002)
            for fn in (by_hand.roc_auc, by_hand.f1)
        ]
        expected.append((month, len(train), len(test), test[LABEL].sum(), *metrics))
    assert tuples(validation.monthly_backtest(gold)) == expected


def test_backtest_skips_month_without_prior_training_data(planted):
    two_months = planted.where("month(date) < 3")
    assert tuples(validation.monthly_backtest(two_months), "month") == [("2026-02",)]
    assert validation.monthly_backtest(planted.where("month(date) = 1")).isEmpty()
