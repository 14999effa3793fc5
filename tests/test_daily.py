"""Tests for feed cleaning, daily aggregation and data quality checks."""

import pytest

from garoa.operators import continuity, daily, quality, readings
from garoa.plans.layers import write_gated_gold
from garoa.queries import silver
from garoa.schemas import HOURLY_MEASURES
from garoa.sources.weather_api import station_hours
from tests.builders import (
    api_body,
    at,
    catalog,
    day,
    feed,
    history,
    reading,
    response,
    responses,
    silver_rows,
)
from tests.compare import records, run_sql, tuples

NAN = float("nan")
NULL_MEASURES = dict.fromkeys(HOURLY_MEASURES)


def test_deduplication_keeps_entire_latest_reading(spark):
    rows = [
        reading(9, at(1), received_at=at(2), precip=9.0),
        reading(1, at(1), received_at=at(3), precip=1.0),
        reading(2, at(1), received_at=at(3), precip=-9999.0),
        reading(3, at(1, 0.001), precip=NAN),
        reading(4, None),
    ]
    latest = readings.get_latest_readings(feed(spark, rows + rows))
    assert tuples(latest, "reading_id", "precip") == [(2, None), (3, None)]


def test_empty_daily_sums_are_zero_by_default_and_optionally_null(spark):
    hourly = readings.with_date(
        feed(spark, [reading(1, at(1), **{**NULL_MEASURES, "temp": NAN})])
    )
    assert tuples(daily.aggregate_hourly_to_daily(hourly)) == [
        ("T001", day(1), 0.0, *[None] * 6, 0.0)
    ]
    assert tuples(daily.aggregate_hourly_to_daily(hourly, empty_sum_as_null=True)) == [
        ("T001", day(1), *[None] * 8)
    ]


def test_daily_aggregation_is_independent_of_partitioning(spark):
    rows = [
        reading(n, at(1, n / 50), precip=n % 7 / 10, wind=n / 3.6) for n in range(1000)
    ]
    hourly = readings.with_date(feed(spark, rows))
    results = [
        tuples(daily.aggregate_hourly_to_daily(hourly.repartition(n)))
        for n in (1, 3, 7)
    ]
    assert results[0] == results[1] == results[2]


def test_station_reading_overrides_api_for_same_hour_even_if_null(spark):
    rows = [
        reading(1, at(1, 0.5), **NULL_MEASURES),
        reading(2, at(1, 23.99), precip=0.5),
    ]
    body = api_body(
        [at(1, 0), at(1, 1), at(1, 23), at(2, 0)], precipitation=[8, 2, 8, 4]
    )
    api_hourly = station_hours(responses(spark, [response(1, body)]))
    gap_filled = daily.build_gap_filled_daily(feed(spark, rows), api_hourly)
    assert tuples(gap_filled, "date", "station_rows", "api_rows", "precip_mm") == [
        (day(1), 2, 1, 2.5),
        (day(2), 0, 1, 4.0),
    ]


def test_backfill_covers_gaps_range_ends_and_missing_stations_but_ignores_clock_errors(
    spark,
):
    hours = [(n, h) for n in (1, 6) for h in range(24)] + [
        (2, 0),
        (2, 0.5),
        (5, 1),
        (7, 5),
    ]
    rows = [reading(n, at(*time)) for n, time in enumerate(hours)] + [
        reading(99, at(8), "X9")
    ]
    hourly = feed(spark, [*rows, reading(100, at(27_000), received_at=at(3))])
    assert continuity.get_feed_date_range(hourly) == (day(1), day(8))

    requests = continuity.build_backfill_requests(
        hourly, catalog(spark), day(1), day(8), request_days=3
    )
    assert tuples(requests) == [
        ("T001", -31.5, -52.5, day(2), day(4), 23 + 24 + 24),
        ("T001", -31.5, -52.5, day(5), day(5), 23),
        ("T001", -31.5, -52.5, day(7), day(8), 23 + 24),
        ("T002", -32.0, -53.0, day(1), day(3), 72),
        ("T002", -32.0, -53.0, day(4), day(6), 72),
        ("T002", -32.0, -53.0, day(7), day(8), 48),
    ]
    assert continuity.build_backfill_requests(
        hourly, catalog(spark), None, None
    ).isEmpty()


@pytest.fixture
def borderline_feed(spark):
    """Return ten rows per station: T001 has exactly 30% missing cells, T002 has one more."""
    rows = []
    for station in ("T001", "T002"):
        rows += [reading(len(rows) + n, at(n), station) for n in range(1, 8)]
        rows += [
            reading(len(rows) + n, None, station, **NULL_MEASURES) for n in range(1, 4)
        ]
    rows[10]["wind"] = -9999.0
    return feed(spark, rows)


def test_station_at_exact_threshold_passes_quality_gate(borderline_feed):
    assert tuples(quality.station_quality_gate(borderline_feed)) == [
        ("T001", 80, 24, 0.3, True),
        ("T002", 80, 25, 0.3125, False),
    ]


def test_gated_gold_records_rejected_stations(spark, lake, borderline_feed):
    gold = write_gated_gold(borderline_feed, catalog(spark), lake)
    assert tuples(gold, "station_id", "date") == [("T001", day(7))]
    assert tuples(spark.read.parquet(lake.rejected("stations"))) == [
        ("T002", 80, 25, 0.3125)
    ]


def test_feed_profile_has_exact_counts_and_estimates_within_tolerance(spark, data_dir):
    missing = " + ".join(
        f"count(*) FILTER ({m} IS NULL OR isnan({m}) OR {m} = -9999)"
        for m in HOURLY_MEASURES
    )
    exact = run_sql(
        f"""SELECT count(*) AS n, {missing} AS gaps, count(DISTINCT station_id) AS stations,
                   count(DISTINCT (station_id, ts)) AS keys
            FROM hourly_readings WHERE ts IS NOT NULL GROUP BY ts::DATE ORDER BY ts::DATE""",
        data_dir,
    )
    profile = silver.approx_feed_profile(spark, data_dir).orderBy("date")
    for actual, expected in zip(records(profile), records(exact), strict=True):
        assert (actual["row_count"], actual["missing_cells"]) == (
            expected["n"],
            expected["gaps"],
        )
        assert actual["station_estimate"] == pytest.approx(
            expected["stations"], rel=0.05, abs=2
        )
        assert actual["key_estimate"] == pytest.approx(
            expected["keys"], rel=0.05, abs=2
        )


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    rows = silver_rows([1, 1, 1, 2, 2, 3], temp_avg=[None, None, None, None, 5.0, 5.0])
    assert tuples(quality.find_duplicate_keys(history(spark, rows))) == [
        ("T001", day(1), 2, 1, 1, 3),
        ("T001", day(2), 1, 2, 4, 5),
    ]


def test_reports_one_violation_per_record_and_rule(spark):
    rows = silver_rows([1]) + silver_rows(
        [1, 1], station_id="t001", codigo_ibge=[4300101, 4300000]
    )
    violations = quality.find_silver_violations(history(spark, rows), catalog(spark))
    assert tuples(violations, "record_id", "rule") == [
        (2, "unknown_station"),
        (3, "repeated_key"),
        (3, "unknown_station"),
        (3, "unmapped_municipality"),
    ]


def test_validation_fails_on_empty_silver_or_missing_key_columns(spark):
    with pytest.raises(ValueError, match="empty"):
        quality.find_silver_violations(history(spark, []), catalog(spark))
    without_keys = history(spark, silver_rows([1])).drop("date", "codigo_ibge")
    with pytest.raises(ValueError, match="codigo_ibge, date"):
        quality.find_silver_violations(without_keys, catalog(spark))
