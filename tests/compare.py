"""Helpers for comparing results against DuckDB or plain Python, ignoring row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from garoa.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(
    sql: str, data_dir: str | None = None, **tables: pa.Table | DataFrame
) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables, or over the given tables by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - tables.keys() if data_dir else ():
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Convert a result to a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_null_safe_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same column order and rows, including duplicates."""
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value, tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | None = None, **tables
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL query's result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir, **tables)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def exchanged_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that the physical plan of ``df`` shuffles or broadcasts."""
    plan = df._jdf.queryExecution().executedPlan()
    names = set()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        names.update(
            node.schema().fieldNames() if "Exchange" in node.nodeName() else ()
        )
    return names


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _null_safe_sort_key(values: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _sort_rows(rows: list[dict]) -> list[dict]:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    float_cols = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }

    def sort_key(row: dict) -> list[tuple]:
        exact_values = [
            str(value) for name, value in row.items() if name not in float_cols
        ]
        return _null_safe_sort_key(
            exact_values
            + [row[name] and round(row[name], 5) for name in sorted(float_cols)]
        )

    return sorted(rows, key=sort_key)
