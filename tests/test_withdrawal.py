"""Tests that day and station deletions reach every live table without changing unrelated rows."""

import pytest

from garoa.operators.lookup import get_latest_observations
from garoa.plans import layers, live, refresh, withdrawal
from garoa.schemas import HOURLY_MEASURES
from tests.builders import (
    at,
    catalog,
    day,
    feed,
    history,
    daily_data_lines,
    reading,
    silver_rows,
    station_file,
)
from tests.compare import assert_same_rows, records, tuples
from tests.test_live import assert_gold_consistent_with_silver

TABLES = (live.live_silver, live.live_months, live.live_gold, live.live_latest)
NULL_MEASURES = dict.fromkeys(HOURLY_MEASURES[2:])


def stations_by_table(spark, lake) -> list[set[str]]:
    return [
        {row["station_id"] for row in records(table(spark, lake).read())}
        for table in TABLES
    ]


def test_station_rejected_by_rebuild_is_deleted_from_all_live_tables(
    spark, lake, tmp_path
):
    bronze_dir = tmp_path / "bronze"
    bronze_dir.mkdir()
    (bronze_dir / "T001.csv").write_bytes(station_file(daily_data_lines(range(1, 10))))
    incomplete = [
        line.replace("900;20;21;19", ";;;") for line in daily_data_lines(range(1, 40))
    ]
    (bronze_dir / "T002.csv").write_bytes(
        station_file(incomplete, preamble={"CODIGO (WMO)": "T002"})
    )
    layers.build_lake(spark, lake, catalog(spark), bronze=str(bronze_dir))
    refresh.sync_live_from_silver(spark, lake)
    refresh.fold_hours(catalog(spark), lake, feed(spark, [reading(1, at(10))]))
    live.get_or_build_latest_observations(spark, lake)
    assert stations_by_table(spark, lake) == [{"T001", "T002"}] * 4
    unaffected_rows = records(
        refresh.read_current_gold(spark, lake).filter("station_id = 'T001'")
    )

    layers.build_gated_lake(spark, lake, catalog(spark), bronze=str(bronze_dir))
    assert stations_by_table(spark, lake) == [{"T001"}] * 4
    assert tuples(live.live_altitudes(spark, lake).read(), "station_id") == [("T001",)]
    assert_same_rows(refresh.read_current_gold(spark, lake), unaffected_rows)


def test_deleting_days_recomputes_features_for_adjacent_rows(spark, lake):
    days = range(1, 100)
    rain = [float(n % 9) for n in days]
    refresh.seed_silver(history(spark, silver_rows(days, precip_mm=rain)), lake)
    live.get_or_build_latest_observations(spark, lake)
    live.delete_station_days(
        history(spark, silver_rows([2, *range(32, 60), *range(88, 120)])), lake
    )
    assert_gold_consistent_with_silver(spark, lake)
    assert tuples(live.live_months(spark, lake).read(), "days") == [(28,), (30,)]
    latest = live.get_or_build_latest_observations(spark, lake)
    assert tuples(latest, "date", "precip_tomorrow") == [(day(87), None)]
    assert_same_rows(
        latest, get_latest_observations(live.get_or_build_live_gold(spark, lake))
    )


def test_purge_recovers_from_failure_and_blocks_station_until_reinstated(
    spark, lake, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    rows = [
        silver_rows(range(1, 10), station_id=code) for code in ("T001", "T002", "t002")
    ]
    refresh.seed_silver(history(spark, sum(rows, [])), lake)
    live.get_or_build_latest_observations(spark, lake)
    readings = feed(
        spark, [reading(1, at(10)), reading(2, at(10), "T002", **NULL_MEASURES)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(live, "revised_features", interrupt)
        withdrawal.purge_rejected_stations(readings, lake)

    report = withdrawal.purge_rejected_stations(readings, lake)
    assert tuples(report.drop("removed_days")) == [
        ("T001", 0.0, True, 9, 3, 3, day(9)),
        ("t002", None, True, 9, 3, 3, day(9)),
    ]
    rejected = spark.read.parquet(lake.rejected("withdrawn_stations"))
    assert tuples(rejected, "station_id", "missing_share") == [("T002", 0.75)]

    refresh.seed_silver(history(spark, rows[1]), lake)
    assert stations_by_table(spark, lake) == [{"T001", "t002"}] * 4
    withdrawal.reinstate_stations(catalog(spark), lake)
    refresh.seed_silver(history(spark, rows[1]), lake)
    assert stations_by_table(spark, lake) == [{"T001", "T002", "t002"}] * 4
