"""Evaluation metrics for predicted rain probabilities."""

import numpy as np
import pytest

from garoa.operators import metrics
from garoa.schemas import DOUBLE, INT, TEXT, build_schema
from garoa.session import create_small_df
from tests import by_hand
from tests.compare import tuples

WORKED_EXAMPLE = [
    (0.9, 1),
    (0.8, 0),
    (0.6, 1),
    (0.3, 1),
    (0.3, 0),
    (0.2, 0),
    (0.1, 1),
    (0.05, 0),
]


def scores(spark, **models):
    rows = [(model, *pair) for model, pairs in models.items() for pair in pairs]
    return create_small_df(
        spark, rows, build_schema(model=TEXT, probability=DOUBLE, label=INT)
    )


@pytest.fixture(scope="module")
def awkward_models():
    """Score distributions that are uniform, heavily tied, or confined to a range of 1e-9."""
    rng = np.random.default_rng(7)
    probs = rng.random(4000)
    labels = (rng.random(4000) < probs).astype(int).tolist()
    variants = {
        "spread": probs,
        "tied": np.maximum(probs.round(1), 0.4),
        "crowded": probs * 1e-9,
    }
    return {
        name: list(zip(values.tolist(), labels)) for name, values in variants.items()
    }


def test_metrics_on_worked_example_with_nulls_and_single_class(spark):
    df = scores(
        spark,
        a=[*WORKED_EXAMPLE, (None, 1), (0.5, None)],
        dry=[(0.1, 0)],
        unscored=[(None, 0)],
    )
    metric_rows = tuples(metrics.compute_metrics(df, ["model"]))
    assert metric_rows == [("a", 4, 4, 0.65625, 2 / 3), ("dry", 0, 1, None, 0)]
    assert tuples(metrics.build_leaderboard(df)) == [
        ("a", 0.6562, 0.6667, 1),
        ("dry", None, 0.0, 2),
    ]
    counts = tuples(metrics.confusion_counts(df, ["model"]))
    assert counts == [("a", 3, 2, 1, 2), ("dry", 0, 0, 0, 1)]
    estimates = tuples(metrics.approx_roc_auc(df, ["model"]))
    assert estimates == [
        ("a", 4, 4, pytest.approx(0.65625, abs=0.002)),
        ("dry", 0, 1, None),
    ]


def test_roc_auc_matches_pairwise_reference(spark, spark_settings, awkward_models):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = {
        name: by_hand.roc_auc(*zip(*pairs)) for name, pairs in awkward_models.items()
    }
    df = scores(spark, **awkward_models)
    actual = dict(tuples(metrics.compute_metrics(df, ["model"]), "model", "roc_auc"))
    assert actual == pytest.approx(expected, rel=1e-12)
    estimated = dict(
        tuples(metrics.approx_roc_auc(df, ["model"]), "model", "auc_estimate")
    )
    assert estimated == pytest.approx(expected, abs=0.002)


def test_decision_uses_unrounded_probability(spark):
    decisions_df = metrics.with_decision(
        scores(spark, a=[(0.3, 0), (0.29996, 0), (None, 0)])
    )
    assert tuples(decisions_df, "shown_probability", "will_rain", "status") == [
        (None, None, None),
        (0.3, False, "Tempo Seco"),
        (0.3, True, "Risco de Chuva"),
    ]


def test_classification_report_includes_absent_class(spark):
    report = metrics.classification_report(
        scores(spark, a=[(0.1, 0), (0.1, 0)]), ["model"]
    )
    assert tuples(report.drop("model")) == [
        ("Chuva", 0, 0, 0, 0),
        ("Sem Chuva", 1, 1, 1, 2),
        ("accuracy", None, None, 1, 2),
        ("macro avg", 0.5, 0.5, 0.5, 2),
        ("weighted avg", 1, 1, 1, 2),
    ]


def test_threshold_sweep_treats_score_at_threshold_as_positive(spark):
    at_threshold = [(percent / 100, 1) for percent in range(101)]
    below_threshold = [
        (float(np.nextafter(percent / 100, 0)), 0) for percent in range(1, 101)
    ]
    sweep = metrics.threshold_sweep(
        scores(spark, a=at_threshold + below_threshold), ["model"]
    )
    assert tuples(sweep, "threshold_pct", "tp", "fp", "fn", "tn", "best") == [
        (step, 101 - step, 100 - step, step, step, step == 0) for step in range(101)
    ]


def test_probability_of_one_falls_in_top_calibration_bin(spark):
    bins = metrics.compute_calibration(
        scores(spark, a=[(0.0, 0), (1.0, 1), (1.0, 0)]), ["model"]
    )
    assert tuples(bins) == [("a", 0, 1, 0.0, 0.0, 0.0), ("a", 9, 2, 1.0, 0.5, 0.5)]
