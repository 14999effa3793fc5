"""Tests for upserts into partitioned Parquet tables, including interrupted writes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from garoa.schemas import DATE, INT, STATION_DAY_KEY, TEXT, build_schema
from garoa.session import create_small_df
from garoa.sources import storage
from garoa.sources.keyed_table import BY_MONTH, KeyedTable
from garoa.sources.lease import LeaseError
from tests.builders import day
from tests.compare import tuples

SCHEMA = build_schema(station_id=TEXT, date=DATE, version=INT)
STORED = [("A", day(1), 5), ("A", day(2), 5), ("A", day(40), 5)]


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "days"), SCHEMA, STATION_DAY_KEY, BY_MONTH
    )
    assert not keyed_table.is_loaded() and keyed_table.read().isEmpty()
    keyed_table.load(create_small_df(spark, STORED, SCHEMA))
    return keyed_table


def changes(table, *rows):
    return create_small_df(table.spark, rows, SCHEMA)


def test_upsert_rewrites_only_affected_partitions_in_one_write(table, monkeypatch):
    feb_files = table.read(["2026-02"]).inputFiles()
    write = DataFrameWriter.parquet
    writes = []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *a, **k: writes.append(write(*a, **k))
    )
    table.upsert(changes(table, ("A", day(2), None), ("B", day(70), 1)))
    table.upsert(changes(table))
    assert tuples(table.read()) == [
        STORED[0],
        ("A", day(2), None),
        STORED[2],
        ("B", day(70), 1),
    ]
    assert table.read(["2026-02"]).inputFiles() == feb_files
    assert table.is_loaded() and len(writes) == 1


def test_merges_retain_at_most_two_versions_and_direct_parquet_read_fails(spark, table):
    for version in range(3):
        table.upsert(changes(table, ("A", day(2), version)))
    assert len(list(Path(table.path).glob("**/month=2026-01/*.parquet"))) == 2
    with pytest.raises(PySparkException):
        spark.read.parquet(table.path)


def test_large_partition_is_bucketed_and_only_affected_bucket_is_rewritten(
    table, tmp_path
):
    rows = [
        (f"S{station}", day(number), 1) for station in range(300) for number in (1, 40)
    ]
    bucketed = replace(table, path=str(tmp_path / "large"), bucket_bytes=2_000)
    bucketed.load(changes(bucketed, *rows))
    files_before = set(bucketed.read().inputFiles())
    assert len(files_before) == 8

    bucketed.upsert(changes(bucketed, ("S7", day(1), 2)))
    bucketed.delete(changes(bucketed, ("S7", day(2), 0)))
    assert len(files_before - set(bucketed.read().inputFiles())) == 1
    assert set(tuples(bucketed.read())) ^ set(rows) == {
        ("S7", day(1), 1),
        ("S7", day(1), 2),
    }
    pruned = bucketed.read_around(
        changes(bucketed, ("S7", day(9), 0), ("S7", day(400), 0))
    )
    assert len(pruned.inputFiles()) == 1 and ("S7", day(1), 2) in tuples(pruned)


def test_growing_partition_is_rebucketed_even_after_interruption(
    table, stop_in_next_text_write
):
    table = replace(table, bucket_bytes=2_000)
    new_rows = [(f"S{station}", day(1), 1) for station in range(250)]
    with stop_in_next_text_write():
        table.upsert(changes(table, *new_rows))
    assert tuples(table.read()) == STORED
    table.upsert(changes(table, *new_rows))
    assert tuples(table.read()) == sorted(STORED + new_rows)
    assert [len(table.read([month]).inputFiles()) for month in table.partitions()] == [
        4,
        1,
    ]

    table.delete(changes(table, *new_rows))
    assert tuples(table.read()) == STORED


def test_legacy_unbucketed_table_supports_read_and_upsert(table):
    storage.publish_manifest(
        table.spark, f"{table.path}/_current", {"2026-01": 0, "2026-02": 0}
    )
    table.upsert(changes(table, ("A", day(40), 6)))
    assert tuples(table.read()) == [*STORED[:2], ("A", day(40), 6)]


def test_merge_does_not_overwrite_concurrent_commit(table):
    def merge_with_concurrent_write(existing, updates):
        table.upsert(changes(table, ("A", day(2), 6)))
        return updates

    with pytest.raises(LeaseError, match="another writer"):
        table.merge(changes(table, ("A", day(1), 9)), merge_with_concurrent_write)
    assert tuples(table.read()) == [STORED[0], ("A", day(2), 6), STORED[2]]


def test_upsert_newest_ignores_stale_versions(table):
    updates = changes(table, ("A", day(1), 4), ("A", day(2), 6), ("A", day(3), 1))
    table.upsert_newest(updates, ["version"])
    assert tuples(table.read(["2026-01"])) == [
        STORED[0],
        ("A", day(2), 6),
        ("A", day(3), 1),
    ]


def test_emptying_partition_does_not_restore_previous_version(table):
    table.upsert(changes(table, ("A", day(40), 6)))
    table.merge(changes(table, ("A", day(40), 0)), table.without)
    assert tuples(table.read()) == STORED[:2] and table.partitions() == ["2026-01"]


def test_failed_merge_leaves_table_unchanged(table):
    def fail_merge(existing, updates):
        return existing.withColumn("version", raise_error(lit("disk full")).cast("int"))

    with pytest.raises(PySparkException, match="disk full"):
        table.merge(changes(table, ("A", day(1), 9)), fail_merge)
    assert tuples(table.read()) == STORED


def test_interrupted_merge_does_not_lose_data(table, stop_in_next_text_write):
    with stop_in_next_text_write():
        table.upsert(changes(table, ("A", day(2), 9), ("A", day(40), 6)))
    assert tuples(table.read()) == STORED

    table.upsert(changes(table, ("A", day(40), 7)))
    assert tuples(table.read()) == [*STORED[:2], ("A", day(40), 7)]


def test_missing_partition_raises_instead_of_reading_as_empty(table, tmp_path):
    next(Path(table.path).glob("**/month=2026-01")).rename(tmp_path / "mislaid")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        table.upsert(changes(table, ("A", day(3), 1)))


def test_reads_latest_manifest_after_each_publish(spark, tmp_path):
    assert storage.read_latest_manifest(spark, str(tmp_path)) is None
    for number in range(10):
        storage.publish_manifest(spark, str(tmp_path), {"number": number})
        assert storage.read_latest_manifest(spark, str(tmp_path)) == {"number": number}
