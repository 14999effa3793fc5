"""Corpus jobs recover from the loss of all executor state."""

import pytest

import corpus_pipeline
from garoa.llm import queries
from tests.compare import tuples
from tests.test_executor_loss import simulate_executor_loss, losing_executors


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.warc_round_trip,
        queries.repeated_passages,
        queries.benchmark_neighbours,
        queries.packed_sequences,
        queries.embedding_clusters,
        corpus_pipeline.run,
    ],
)
def test_job_returns_same_rows_after_executor_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    with losing_executors(spark):
        recovered_df = query(spark, data_dir)
    simulate_executor_loss(spark)
    assert tuples(recovered_df) == tuples(query(spark, data_dir))
