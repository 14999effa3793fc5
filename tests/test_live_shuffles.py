"""Shuffle volume and correctness of live table updates."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull

from garoa.plans import live, refresh
from garoa.schemas import DATE, INT, STATION_DAY_KEY, TEXT, build_schema
from garoa.session import create_small_df
from garoa.sources import keyed_table
from garoa.sources.keyed_table import BY_MONTH, KeyedTable
from tests.builders import at, catalog, day, feed, history, reading, silver_rows
from tests.compare import tuples
from tests.shuffles import shuffled_rows

SCHEMA = build_schema(station_id=TEXT, date=DATE, version=INT)
STORED = [
    (f"S{station}", day(number), 5) for station in range(400) for number in (1, 40, 70)
]


@pytest.fixture
def table(spark, tmp_path, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target = KeyedTable(
        spark, str(tmp_path / "days"), SCHEMA, STATION_DAY_KEY, BY_MONTH
    )
    target.load(create_small_df(spark, STORED, SCHEMA))
    return target


@pytest.mark.parametrize("broadcast_keys", [1000, 2])
def test_small_upsert_into_large_table_does_not_shuffle_unaffected_rows(
    spark, table, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keyed_table, "_BYPASS_BYTES", 0, raising=False)
    monkeypatch.setattr(
        keyed_table, "MAX_BROADCAST_HASHES", broadcast_keys, raising=False
    )
    newer_rows = [
        ("S1", day(1), 6),
        ("S2", day(40), 6),
        ("S3", day(70), 6),
        ("N", day(100), 1),
    ]
    changes_df = create_small_df(spark, [*newer_rows, ("S2", day(1), 4)], SCHEMA)
    with shuffled_rows(spark) as shuffled:
        table.upsert_newest(changes_df, ["version"])
    assert sum(shuffled) < 50
    replaced_rows = {("S1", day(1), 5), ("S2", day(40), 5), ("S3", day(70), 5)}
    assert tuples(table.read()) == sorted({*STORED, *newer_rows} - replaced_rows)
    assert table.version() == 2


def test_upsert_with_null_key_does_not_replace_existing_rows(spark, table):
    for version in (1, 2):
        table.upsert(create_small_df(spark, [(None, day(1), version)], SCHEMA))
    assert tuples(table.read().filter(isnull("station_id")), "version") == [(1,), (2,)]


def test_bulk_delete_shuffles_existing_rows_once(spark, table):
    keys_to_delete = create_small_df(spark, STORED[:30], SCHEMA).select(
        *STATION_DAY_KEY
    )
    with shuffled_rows(spark) as shuffled:
        table.delete(keys_to_delete)
    assert sum(shuffled) < 1.2 * len(STORED)
    assert tuples(table.read()) == sorted(STORED[30:])


def test_history_is_shuffled_once_for_silver_and_once_for_gold(spark, lake):
    history_df = history(spark, silver_rows(range(1, 700)))
    with shuffled_rows(spark) as shuffled:
        refresh.seed_silver(history_df, lake)
    assert sum(shuffled) < 1.2 * 699
    with shuffled_rows(spark) as shuffled:
        live.get_or_build_live_gold(spark, lake)
    assert sum(shuffled) < 1.4 * 699
    assert live.live_gold(spark, lake).read().count() == 693


def test_readings_are_shuffled_once_and_deduplicated_to_latest(spark, lake):
    rows = [reading(number, at(1, number / 64), temp=1.0) for number in range(1000)]
    incoming_df = feed(spark, [*rows, reading(1000, at(1), temp=2.0)])
    with shuffled_rows(spark) as shuffled:
        refresh.fold_hours(catalog(spark), lake, incoming_df)
    assert sum(shuffled) < 1.3 * len(rows)
    refresh.fold_hours(catalog(spark), lake, feed(spark, rows[:1]))
    stored_df = live.live_readings(spark, lake).read()
    assert tuples(stored_df.groupBy("temp").count()) == [(1.0, 999), (2.0, 1)]


def test_refresh_cleans_up_shuffle_files(spark, lake):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for path in disk_manager.localDirsString()
            for f in Path(path).glob("*/shuffle_*")
        }

    history_df = history(spark, silver_rows(range(1, 700)))
    files_before = list_shuffle_files()
    refresh.seed_silver(history_df, lake)
    live.get_or_build_live_gold(spark, lake)
    assert (
        sum(f.stat().st_size for f in list_shuffle_files() - files_before if f.exists())
        < 5_000
    )
