"""Tests that each query with a reference SQL statement matches that SQL's result in DuckDB."""

import importlib
import inspect

import pytest

from tests.compare import assert_matches_sql, assert_same_rows

AREAS = (
    "ingestion",
    "silver",
    "gold",
    "reports",
    "climate",
    "models",
    "evaluation",
    "streams",
)


def _queries_with_sql():
    for area in AREAS:
        query_module = importlib.import_module(f"garoa.queries.{area}")
        sql_module = importlib.import_module(f"garoa.queries.{area}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            sql = getattr(sql_module, f"{name.removesuffix('_sql').upper()}_SQL", None)
            if sql and inspect.getmodule(query) is query_module:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "other",
    [
        [{"a": 1, "b": 2.000001}],
        [{"a": 1, "b": None}],
        [{"b": 2.0, "a": 1}],
        [{"a": 1, "b": 2.0}] * 2,
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 2.0}], other)
