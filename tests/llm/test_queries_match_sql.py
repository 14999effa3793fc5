"""Check corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import pytest

from garoa.llm import queries, queries_sql
from garoa.llm.tables import REQUIRED_COLUMNS, read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.benchmark_neighbours, queries_sql.BENCHMARK_NEIGHBOURS_SQL),
        (queries.embedding_clusters, queries_sql.EMBEDDING_CLUSTERS_SQL),
    ],
    ids=[
        "warc_round_trip",
        "benchmark_contamination",
        "benchmark_neighbours",
        "clusters",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    tables = {name: read_table(spark, data_dir, name) for name in REQUIRED_COLUMNS}
    assert_matches_sql(query(spark, data_dir), sql, **tables)
