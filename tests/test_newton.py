"""Tests comparing the logistic regression solver for large tables with MLlib."""

import pytest
from pyspark.sql.functions import col

from garoa.models import classifiers
from garoa.models.preparation import prepare_training
from garoa.schemas import LABEL
from tests.builders import synthetic_gold


@pytest.mark.parametrize("separable", [False, True])
def test_large_table_solver_matches_mllib_coefficients(spark, monkeypatch, separable):
    gold = synthetic_gold(spark)
    if separable:
        gold = gold.withColumn("lat", col(LABEL) * 1.0).withColumn("lon", col("lat"))
    training = prepare_training(gold)
    expected = classifiers.fit_logistic(training)
    monkeypatch.setattr(classifiers, "_MLLIB_LOGISTIC_ROWS", 0, raising=False)
    monkeypatch.delattr(classifiers, "LogisticRegression")
    actual = classifiers.fit_logistic(training)
    assert actual.weights == pytest.approx(expected.weights, abs=5e-3)
    assert actual.intercept == pytest.approx(expected.intercept, abs=5e-3)
