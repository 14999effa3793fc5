"""Live table updates from hourly readings, API responses, rebuilt history and backfills."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameReader

from garoa.models.bundle import save_bundle
from garoa.plans import forecasting, live, refresh
from garoa.plans.backfill import backfill_history
from garoa.schemas import ARCHIVES
from garoa.session import create_small_df
from tests import by_hand
from tests.builders import (
    api_body,
    at,
    catalog,
    day,
    feed,
    files,
    history,
    daily_data_lines,
    reading,
    response,
    responses,
    silver_rows,
    station_file,
    build_zip,
)
from tests.compare import assert_same_rows, records, tuples


def silver(spark, lake, *columns):
    return tuples(live.live_silver(spark, lake).read(), *columns)


def assert_gold_consistent_with_silver(spark, lake):
    expected = by_hand.gold(
        records(live.live_silver(spark, lake).read().drop("action")), []
    )
    assert expected
    assert_same_rows(live.live_gold(spark, lake).read().select(*expected[0]), expected)


def test_feed_merge_replaces_entire_daily_rows_and_is_idempotent(spark, lake):
    refresh.seed_silver(
        history(spark, silver_rows([1, 1, 2], temp_avg=[1.0, 2.0, 3.0])), lake
    )
    readings = feed(spark, [reading(1, at(2), temp=None), reading(2, at(3), temp=5.0)])
    refresh.fold_hours(catalog(spark), lake, readings)
    assert silver(spark, lake, "date", "temp_avg", "action") == [
        (day(1), 2.0, "kept"),
        (day(2), None, "updated"),
        (day(3), 5.0, "inserted"),
    ]
    merged = silver(spark, lake, *live.SOURCED_SILVER.names)
    refresh.seed_silver(history(spark, []), lake)
    refresh.fold_hours(catalog(spark), lake, readings)
    assert silver(spark, lake, *live.SOURCED_SILVER.names) == merged


def test_adding_station_does_not_scan_old_month_partitions(spark, lake, monkeypatch):
    refresh.seed_silver(history(spark, silver_rows(range(1, 100))), lake)
    live.get_or_build_latest_observations(spark, lake)
    read_parquet = DataFrameReader.parquet
    scanned_months = set()

    def spy(reader, *paths):
        scanned_months.update(
            path.partition("month=")[2] for path in paths if "month=" in path
        )
        return read_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy)
    refresh.fold_hours(catalog(spark), lake, feed(spark, [reading(1, at(99), "T002")]))
    assert scanned_months == {"2026-04"}


def test_late_and_new_readings_rewrite_one_bucket_per_affected_month(spark, lake):
    lake = replace(lake, bucket_bytes=48_000)
    days = range(1, 213)
    rain = [9.0 * (number % 10 == 0) for number in days]
    rows = [
        silver_rows(days, station_id=f"T{code:03d}", precip_mm=rain)
        for code in range(20)
    ]
    refresh.seed_silver(history(spark, sum(rows, [])), lake)
    live.get_or_build_live_gold(spark, lake)
    tables = live.live_silver(spark, lake), live.live_gold(spark, lake)
    before = [set(table.read().inputFiles()) for table in tables]
    assert [len(paths) for paths in before] == [7 * 2, 7 * 4]

    late_and_new = [reading(1, at(45), precip=3.0), reading(2, at(212))]
    refresh.fold_hours(catalog(spark), lake, feed(spark, late_and_new))
    replaced = [
        paths - set(table.read().inputFiles()) for paths, table in zip(before, tables)
    ]
    months = [
        sorted(int(path.split("month=2026-")[1][:2]) for path in paths)
        for paths in replaced
    ]
    assert months == [[2, 7], [2, 3, 7]]
    assert_gold_consistent_with_silver(spark, lake)


def test_daily_runs_aggregate_same_day_readings_across_batches(
    spark, lake, small_forest
):
    save_bundle(spark, small_forest, lake.bundle)
    seed_rows = silver_rows(range(24, 32)) + silver_rows(
        range(24, 33), station_id="T002"
    )
    refresh.seed_silver(history(spark, seed_rows), lake)

    def run(rows):
        forecast_df = forecasting.run_daily_forecast(
            feed(spark, rows), catalog(spark), lake
        )
        return tuples(forecast_df, "station_id", "date", "precip_mm")

    partial_day = [reading(hour, at(32, hour), precip=1.0) for hour in range(23)]
    assert run(partial_day) == [("T001", day(32), 23.0), ("T002", day(32), 0.0)]
    late_reading = reading(23, at(32, 23), precip=0.5)
    null_pressure = reading(24, at(32), "T002", pressure=None)
    assert run([late_reading, null_pressure]) == [
        ("T001", day(32), 23.5),
        ("T002", day(31), 0.0),
    ]
    assert_gold_consistent_with_silver(spark, lake)


@pytest.mark.parametrize("step", ["change_silver", "revised_features"])
def test_next_run_completes_interrupted_refresh(spark, lake, monkeypatch, step):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    refresh.seed_silver(history(spark, silver_rows(range(1, 9))), lake)
    live.get_or_build_live_gold(spark, lake)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(live, step, interrupt)
        refresh.fold_hours(
            catalog(spark), lake, feed(spark, [reading(1, at(9), precip=6.0)])
        )

    refresh.fold_hours(catalog(spark), lake, feed(spark, [reading(2, at(50), "T002")]))
    assert (day(9), 6.0) in silver(spark, lake, "date", "precip_mm")
    assert_gold_consistent_with_silver(spark, lake)


def test_sync_from_rebuilt_silver_preserves_feed_updates(spark, lake):
    lake.silver.write_parquet(history(spark, silver_rows(range(5, 12))))
    refresh.sync_live_from_silver(spark, lake)
    refresh.fold_hours(
        catalog(spark), lake, feed(spark, [reading(1, at(11), precip=7.0)])
    )
    live.get_or_build_live_gold(spark, lake)

    lake.silver.write_parquet(history(spark, silver_rows(range(1, 12), precip_mm=2.0)))
    refresh.sync_live_from_silver(spark, lake)
    rows = silver(spark, lake, "precip_mm", "source")
    assert rows == [(2.0, "history")] * 10 + [(7.0, "station")]
    assert_gold_consistent_with_silver(spark, lake)
    files_before = live.live_silver(spark, lake).read().inputFiles()
    refresh.sync_live_from_silver(spark, lake)
    assert live.live_silver(spark, lake).read().inputFiles() == files_before


def test_api_readings_fill_feed_gaps_in_any_order_without_overwriting_history(
    spark, lake
):
    refresh.seed_silver(history(spark, silver_rows([1, 2], altitude=[5.0, 8.0])), lake)
    hours = [at(1), at(2), at(2, 1), at(3), at(3, 1), at(4)]
    responses_df = responses(
        spark, [response(1, api_body(hours)), response(2, None, status=None)]
    )
    refresh.refresh_with_api(
        responses_df, catalog(spark), lake, feed(spark, [reading(1, at(2, 0.5))])
    )
    late_readings = feed(spark, [reading(2, at(3), precip=4.0), reading(3, at(5))])
    refresh.fold_hours(catalog(spark), lake, late_readings, known_altitudes=True)
    assert silver(spark, lake, "date", "source", "precip_mm", "altitude") == [
        (day(1), "history", 0.0, 5.0),
        (day(2), "mixed", 1.0, 8.0),
        (day(3), "mixed", 5.0, 8.0),
        (day(4), "api", 1.0, 8.0),
        (day(5), "station", 0.0, 8.0),
    ]
    assert tuples(
        spark.read.parquet(lake.rejected("api_responses")), "response_id"
    ) == [(2,)]


def test_api_only_station_is_forecast_and_verified(spark, lake, small_forest):
    rain = dict.fromkeys(range(1, 11), 0.0) | {8: 0.5}
    hours = [at(number, hour) for number in rain if number != 9 for hour in range(24)]
    body = api_body(hours, precipitation=[rain[hour.day] for hour in hours])

    def transport(request, timeout):
        return (200, body) if request["start_date"].day == 1 else (503, "")

    stations = catalog(spark).limit(1)
    for _ in range(2):
        refresh.backfill_from_api(stations, lake, day(1), day(10), transport=transport)
    requested_ranges = tuples(
        spark.read.parquet(lake.api_calls), "start_date", "end_date"
    )
    assert requested_ranges == [(day(1), day(10)), (day(9), day(9))]

    with pytest.raises(FileNotFoundError, match="model bundle"):
        forecasting.verify_forecasts(spark, lake)
    save_bundle(spark, small_forest, lake.bundle)
    verified = forecasting.verify_forecasts(spark, lake)
    assert tuples(
        verified, "date", "source", "will_rain", "observed_mm", "outcome"
    ) == [
        (day(7), "api", False, 12.0, "miss"),
        (day(8), "api", False, None, "unverified"),
        (day(10), "api", False, None, "unverified"),
    ]


def test_backfill_uses_highest_priority_source_per_day_and_updates_gold(spark, lake):
    refresh.seed_silver(history(spark, silver_rows(range(5, 13))), lake)

    def build_export(*rows):
        lines = (f"{station};{date};{rain};1000" for station, date, rain in rows)
        return "\n".join(["station_id;date;precip_mm;pressure_avg", *lines])

    def build_file(days, rain):
        return station_file(daily_data_lines(days, rain))

    exports = {
        "a.csv": build_export(*(("T001", day(number), 1) for number in range(1, 6))),
        "b.csv": build_export(
            ("T001", day(1), 2), ("T001", day(1), 3), ("", day(1), 9), ("T001", "", 9)
        ),
    }
    raw_files = {"a.csv": build_file([2, 3, 4, 5], "4"), "b.csv": build_file([2], "5")}
    archives = [
        (f"{n}.zip", build_zip({"x_T001_": build_file([4, 5], str(n))})) for n in (6, 7)
    ]
    backfill_history(catalog(spark), lake, files=files(spark, raw_files))
    backfill_history(
        catalog(spark),
        lake,
        create_small_df(spark, archives, ARCHIVES),
        exports=files(spark, exports),
    )
    assert silver(spark, lake, "date", "source", "precip_mm")[:5] == [
        (day(1), "export", 3.0),
        (day(2), "file", 5.0),
        (day(3), "file", 4.0),
        (day(4), "archive", 7.0),
        (day(5), "history", 0.0),
    ]
    assert_gold_consistent_with_silver(spark, lake)
    assert tuples(spark.read.parquet(lake.rejected("export_rows")), "line_no") == [
        (4,),
        (5,),
    ]
