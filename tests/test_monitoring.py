"""Tests for sensor outage detection, feature drift and consistent serving of the gold table."""

import random

import pytest

from garoa.models.bundle import load_bundle
from garoa.operators.drift import compute_ks_distances
from garoa.operators.outages import find_sensor_outages
from garoa.operators.readings import get_latest_readings
from garoa.plans import live, publishing, refresh, serving
from garoa.queries.silver_sql import SENSOR_OUTAGES_SQL
from garoa.schemas import DOUBLE, TEXT, build_schema
from garoa.session import create_small_df
from tests.builders import at, catalog, day, feed, history, reading, silver_rows
from tests.compare import assert_matches_sql, tuples

SAMPLES = build_schema(source=TEXT, x=DOUBLE, y=DOUBLE)


def test_outages_are_bounded_by_valid_values_or_first_and_last_readings(spark):
    rain = {
        at(1): None,
        at(2): None,
        at(2, 1): 0.0,
        at(3, 1): 0.0,
        at(3, 5): None,
        at(9): -9999.0,
    }
    rows = [reading(i, ts, precip=rain[ts]) for i, ts in enumerate(rain)]
    outages = find_sensor_outages(
        get_latest_readings(feed(spark, rows)), measures=["precip", "wind"]
    )
    assert tuples(outages.drop("station_id")) == [
        ("precip", at(1), at(2, 1), 1, False),
        ("precip", at(3, 1), at(9), 1, True),
        ("wind", at(3, 5), at(9), 0, False),
    ]
    assert find_sensor_outages(feed(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="longer than a day"):
        find_sensor_outages(feed(spark, []), hours=12)


def test_outages_from_daily_aggregates_match_row_level_sql(spark):
    rng = random.Random(5)
    rows = [
        reading(
            i,
            at(240, rng.randrange(400)) if i % 50 else None,
            f"S{rng.randrange(1 + i % 40)}",
            precip=rng.choice([None, None, None, float("nan"), 0.0]),
            wind=None,
        )
        for i in range(900)
    ]
    readings = feed(spark, rows + rows[:99])
    outages = find_sensor_outages(get_latest_readings(readings))
    assert_matches_sql(outages, SENSOR_OUTAGES_SQL, hourly_readings=readings)


def test_ks_distance_is_max_difference_between_empirical_cdfs(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    train = [round(rng.gauss(0, 1), 2) if i % 3 else 0.0 for i in range(600)]
    samples = {
        "same": [value + 1e-9 for value in train] * 3,
        "lower": [round(rng.gauss(-0.4, 1), 1) for _ in range(70)] + [-0.0],
        "apart": [99.0],
        None: [round(rng.gauss(0, 3), 3) for _ in range(200)],
    }

    def naive_ks(values):
        groups = train, [round(value, 6) for value in values]
        cdfs = (
            [sum(v <= x for v in group) / len(group) for group in groups]
            for x in sum(groups, [])
        )
        return max(abs(train_cdf - sample_cdf) for train_cdf, sample_cdf in cdfs)

    baseline = create_small_df(
        spark, [("old", value, None) for value in [*train, None]], SAMPLES
    )
    current = [
        (name, value, 1.0) for name, values in samples.items() for value in values
    ]
    current = create_small_df(spark, [*current, ("blank", None, None)], SAMPLES)
    rows = tuples(compute_ks_distances(baseline, current, "source", ["x", "y"]))
    actual = {row[:2]: row[2:] for row in rows}
    for name, values in samples.items():
        assert actual[name, "x"] == (
            600,
            len(values),
            0,
            pytest.approx(naive_ks(values), abs=1e-12),
        )
        assert actual[name, "y"] == (0, len(values), 0, None)
    assert (actual["same", "x"][3], actual["apart", "x"][3]) == (0, 1)
    assert actual["blank", "x"] == (600, 0, 1, None)
    assert compute_ks_distances(baseline, current.limit(0), "source", ["x"]).isEmpty()


def test_sql_training_and_forecasts_all_read_refreshed_gold(spark, lake):
    days = range(1, 41)
    rows = silver_rows(days, precip_mm=[float(n % 3) for n in days])
    lake.silver.write_parquet(
        history(spark, rows + silver_rows(range(1, 9), station_id="T002"))
    )
    refresh.sync_live_from_silver(spark, lake)
    table_name = publishing.publish_gold(
        refresh.read_current_gold(spark, lake), lake, "served"
    )
    refresh.fold_hours(
        catalog(spark), lake, feed(spark, [reading(1, at(41), precip=0.5)])
    )

    report = serving.serve_current_gold(spark, lake, day(31), "served")
    assert tuples(report.drop("probability", "will_rain")) == [
        ("T001", 35, 34.5, 24, 11, day(41), "station", 1.0),
        ("T002", 2, 0.0, 2, 0, day(8), "history", 8.0),
    ]
    scored = load_bundle(spark, lake.bundle).score(
        live.get_or_build_latest_observations(spark, lake)
    )
    written = spark.read.parquet(lake.forecasts("daily.parquet"))
    assert (
        len({tuple(tuples(df, "probability")) for df in (report, scored, written)}) == 1
    )
    assert spark.table(table_name).count() == 37
