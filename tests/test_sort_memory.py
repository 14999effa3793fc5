"""Tests for per-task sort memory and correctness of live table writes."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, octet_length, spark_partition_id

from garoa.plans import live, refresh
from garoa.schemas import DATE, INT, STATION_DAY_KEY, TEXT, build_schema
from garoa.session import create_small_df
from garoa.sources import keyed_table
from garoa.sources.keyed_table import BY_MONTH, KeyedTable
from tests.builders import at, day, feed, history, reading, silver_rows
from tests.compare import tuples

SCHEMA = build_schema(station_id=TEXT, date=DATE, version=INT)
TASK_BYTES = 100_000


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "days"), SCHEMA, STATION_DAY_KEY, BY_MONTH)


@pytest.fixture
def written(monkeypatch):
    """Capture each DataFrame written to a live table, as partitioned for sorting and writing."""
    original_write = KeyedTable._write
    captured_dfs = []

    def capture_write(table, partitioned_df, *args):
        captured_dfs.append(partitioned_df)
        original_write(table, partitioned_df, *args)

    monkeypatch.setattr(KeyedTable, "_write", capture_write)
    return captured_dfs


def max_task_sort_bytes(df: DataFrame) -> int:
    """Return the largest partition's UnsafeRow bytes, including a length and pointer per row."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_words = (
        1 + len(df.columns) + sum(ceil(octet_length(name) / 8) for name in string_cols)
    )
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        F.sum(8 * row_words + 4 + 16)
    )
    return max(size for _, size in partition_sizes.collect())


def test_upsert_sorts_readings_once_for_new_and_existing_days(
    spark, lake, written, tmp_path
):
    for i, ts in enumerate([at(1), at(2), at(2, 1)]):
        # Read from Parquet because Spark plans file scans differently from in-memory data.
        batch_path = str(tmp_path / f"delivery-{i}")
        feed(spark, [reading(i, ts)]).write.parquet(batch_path)
        live.upsert_readings(spark.read.parquet(batch_path), lake)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in written]
    assert [plan.count("Sort [") for plan in plans] == [1, 1, 1]
    assert tuples(live.live_readings(spark, lake).read(), "reading_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_upsert_handles_null_and_duplicate_keys_in_new_and_existing_partitions(
    spark, table
):
    def upsert(*rows):
        table.upsert_newest(create_small_df(spark, rows, SCHEMA), ["version"])
        return tuples(table.read(), "version")

    assert upsert() == []
    initial_rows = (
        ("A", day(1), 1),
        ("A", day(1), 2),
        ("A", day(1), 2),
        (None, day(1), 3),
    )
    assert upsert(*initial_rows, (None, day(1), 4)) == [(2,), (4,)]
    assert upsert((None, day(40), 5), (None, day(40), None)) == [(2,), (4,), (5,)]
    assert upsert((None, day(1), 6), ("A", day(70), 7)) == [
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize("stations", [1, 50])
def test_upsert_respects_task_sort_limit(spark, lake, written, monkeypatch, stations):
    monkeypatch.setattr(keyed_table, "_MOST_TASK_BYTES", TASK_BYTES)
    rows = [reading(i, at(1, i / 256), f"S{i % stations}") for i in range(4000)]
    live.upsert_readings(feed(spark, rows), lake)
    assert max_task_sort_bytes(written[-1]) < 1.2 * TASK_BYTES
    assert live.live_readings(spark, lake).read().count() == len(rows)


def test_seed_silver_respects_task_sort_limit(spark, lake, written, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MOST_TASK_BYTES", TASK_BYTES)
    rows = [
        row
        for code in range(70)
        for row in silver_rows(range(1, 41), station_id=f"S{code}")
    ]
    refresh.seed_silver(history(spark, rows), lake)
    assert max_task_sort_bytes(written[-1]) < 1.2 * TASK_BYTES
    assert live.live_silver(spark, lake).read().count() == len(rows)


def test_delete_respects_task_sort_limit_with_small_files(
    spark, table, written, monkeypatch
):
    rows = [(f"S{code}", day(n), 1) for code in range(300) for n in range(1, 31)]
    table.load(create_small_df(spark, rows, SCHEMA))
    monkeypatch.setattr(keyed_table, "_MOST_TASK_BYTES", TASK_BYTES)
    table.delete(create_small_df(spark, rows[:30], SCHEMA).select(*STATION_DAY_KEY))
    assert max_task_sort_bytes(written[-1]) < 1.2 * TASK_BYTES
    assert tuples(table.read()) == sorted(rows[30:])
