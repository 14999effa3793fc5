"""Tests that results are unchanged after executor loss drops shuffle files and cached blocks."""

import threading
from contextlib import contextmanager

from garoa.models.classifiers import fit_forest
from garoa.models.preparation import prepare_training
from garoa.operators.features import build_gold
from garoa.queries import evaluation, evaluation_sql, gold_sql, silver, silver_sql
from garoa.sources.tables import read_table
from tests.builders import synthetic_gold
from tests.compare import assert_matches_sql, tuples


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def losing_executors(spark, max_failures=3, seconds_apart=1.0):
    """Simulate repeated executor loss within the context, staying under Spark's retry limit."""
    finished = threading.Event()

    def inject_failures():
        for _ in range(max_failures):
            if not finished.wait(seconds_apart):
                simulate_executor_loss(spark)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        finished.set()
        injector_thread.join()


def test_range_partitioned_results_are_unchanged_after_executor_loss(spark, data_dir):
    history = read_table(spark, data_dir, "weather_daily")
    results = {
        gold_sql.SILVER_TO_GOLD_SQL: build_gold(
            history, ["record_id"], long_series_rows=1_000
        ),
        evaluation_sql.ROC_AUC_SQL: evaluation.roc_auc(spark, data_dir),
    }
    for sql, result in results.items():
        result.toArrow()
        simulate_executor_loss(spark)
        assert_matches_sql(result, sql, data_dir)


def test_upsert_recovers_from_executor_loss(spark, data_dir):
    with losing_executors(spark):
        merged = silver.silver_upsert(spark, data_dir)
    assert_matches_sql(merged, silver_sql.SILVER_UPSERT_SQL, data_dir)


def test_forest_training_is_deterministic_under_executor_loss(spark):
    gold = synthetic_gold(spark)
    training = prepare_training(gold)
    with losing_executors(spark, seconds_apart=0.4):
        model = fit_forest(training, numTrees=20)
    assert tuples(model.score(gold)) == tuples(
        fit_forest(training, numTrees=20).score(gold)
    )
