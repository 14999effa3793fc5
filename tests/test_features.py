"""Tests for the silver-to-gold transformation and other time series operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    explode,
    lit,
    sequence,
    spark_partition_id,
    unix_date,
)

from garoa.operators import continuity, series
from garoa.operators.daily import deduplicate_station_days
from garoa.operators.features import (
    add_features,
    build_calendar_gold,
    build_gold,
    drop_unlabelled,
    revised_features,
    station_months,
)
from garoa.queries.gold_sql import CALENDAR_GOLD_SQL, GOLD_DROP_AUDIT_SQL
from garoa.queries.silver_sql import DRY_SPELLS_SQL, SERIES_GAPS_SQL
from garoa.schemas import GOLD
from tests import by_hand
from tests.builders import day, history, messy_silver_rows, silver_rows
from tests.compare import assert_matches_sql, assert_same_rows, records, tuples

LOAD_ORDER = ["record_id"]
# Row thresholds that split no series, only the longest, and all series into blocks.
LIMITS = [10_000, 100, 0]


@pytest.fixture(scope="module")
def messy(spark):
    duplicate_day_rows = messy_silver_rows(2, {"crowded": 90}, span=1)
    dry_rows = silver_rows(range(1, 70), station_id="desert")
    rows = messy_silver_rows(1, {"A": 400, "B": 60, "a": 9, "single": 1})
    return history(spark, rows + duplicate_day_rows + dry_rows)


def test_gold_features_match_worked_example(spark):
    rows = silver_rows(
        [*range(1, 12), 14, 15],
        precip_mm=[0, 2, 0, 0.4, 1, 0, 0, 0.8, 5, 0, 0, 0, 1],
        temp_avg=[20, 21, 22, 23, 24, 25, 26, None, 22, 21, 20, 19, 24],
        humidity_avg=[70, 80, 60, 65, 85, 70, 55, 76, 94, 70, 61, 64, 91],
        pressure_avg=[
            1010,
            1008,
            1011,
            1012,
            1007,
            1009,
            1013,
            1010,
            1004,
            None,
            1012,
            1015,
            1009,
        ],
    )
    gold = build_gold(history(spark, rows).drop("record_id"))
    assert gold.schema.simpleString() == GOLD.simpleString()
    columns = gold.orderBy("date").toArrow().to_pydict()
    assert columns["date"] == [day(n) for n in (7, 8, 9, 14, 15)]
    for name, expected in {
        "precip_tomorrow": [0.8, 5, 0, 1, None],
        "rain_tomorrow": [0, 1, 0, 1, 0],
        "precip_lag_1d": [0, 0, 0.8, 0, 0],
        "precip_lag_2d": [1, 0, 0, 0, 0],
        "precip_sum_3d": [1, 0.8, 5.8, 0, 1],
        "precip_sum_7d": [3.4, 4.2, 7.2, 5.8, 6.8],
        "rain_days_7d": [2, 2, 2, 1, 2],
        "pressure_change_24h": [4, -3, -6, 3, -6],
        "dry_days": [2, 3, 0, 3, 0],
        "temp_avg_3d": [25, None, None, 20, 21],
        "humidity_avg_3d": [70, 67, 75, 65, 72],
        "day_of_year_sin": [0.120126, 0.137185, 0.154204, 0.238513, 0.255182],
        "day_of_year_cos": [0.992759, 0.990545, 0.988039, 0.971139, 0.966893],
    }.items():
        assert columns[name] == pytest.approx(expected, abs=1e-6), name


@pytest.mark.parametrize("limit", LIMITS)
def test_gold_matches_reference_with_and_without_splitting(messy, limit):
    gold = build_gold(messy, LOAD_ORDER, long_series_rows=limit)
    assert_same_rows(gold, by_hand.gold(records(messy)))


def test_splits_all_series_when_max_listed_stations_is_exceeded(messy, monkeypatch):
    monkeypatch.setattr(series, "_MAX_LISTED_STATIONS", 1)
    gold = build_gold(messy, LOAD_ORDER, long_series_rows=50)
    assert_same_rows(gold, by_hand.gold(records(messy)))


def test_null_station_rows_form_separate_series(spark):
    silver = history(spark, messy_silver_rows(3, {None: 50, "A": 20}))
    split_gold = build_gold(silver, LOAD_ORDER, long_series_rows=30)
    assert_same_rows(split_gold, build_gold(silver, LOAD_ORDER))


def test_long_series_is_split_across_partitions(spark):
    skewed = history(spark, silver_rows([1])).withColumn(
        "record_id", explode(sequence(lit(1), lit(40_000)))
    )
    features = add_features(skewed, LOAD_ORDER, long_series_rows=1_000)
    stats = features.groupBy(spark_partition_id()).agg(
        count("dry_days"), F.max("dry_days")
    )
    sizes, streaks = zip(*[row[1:] for row in stats.collect()])
    assert sum(sizes) == max(streaks) == 40_000
    assert max(sizes) <= 2 * 40_000 / spark.sparkContext.defaultParallelism + 1_000


@pytest.mark.parametrize("limit", LIMITS[:2])
def test_dry_spells_and_drop_audit_match_sql_with_and_without_splitting(messy, limit):
    spells = continuity.find_dry_spells(messy, long_series_rows=limit)
    assert_matches_sql(spells, DRY_SPELLS_SQL, weather_daily=messy)
    audit = continuity.audit_dropped_gold_rows(
        messy, LOAD_ORDER, long_series_rows=limit
    )
    assert_matches_sql(audit, GOLD_DROP_AUDIT_SQL, weather_daily=messy)


def test_gaps_and_calendar_gold_match_sql(messy):
    assert_matches_sql(
        continuity.find_series_gaps(messy), SERIES_GAPS_SQL, weather_daily=messy
    )
    calendar_gold = build_calendar_gold(deduplicate_station_days(messy, LOAD_ORDER))
    assert_matches_sql(calendar_gold, CALENDAR_GOLD_SQL, weather_daily=messy)


def test_calendar_gold_matches_labelled_gold_without_gaps(spark):
    silver = history(spark, silver_rows(range(1, 12), precip_mm=[0.0, 3.0, 0.0] * 4))
    assert_same_rows(build_calendar_gold(silver), drop_unlabelled(build_gold(silver)))


def test_features_do_not_leak_future_data(messy):
    def build_features(silver):
        gold = build_gold(silver, LOAD_ORDER).filter(col("date") <= day(30))
        return gold.drop("precip_tomorrow", "rain_tomorrow")

    assert_same_rows(
        build_features(messy), build_features(messy.filter(col("date") <= day(30)))
    )


def test_wet_threshold_is_configurable(spark):
    silver = history(spark, silver_rows(range(1, 9), precip_mm=2.0))
    gold = build_gold(silver, wet_mm=5.0)
    assert tuples(gold, "rain_tomorrow", "rain_days_7d", "dry_days") == [
        (0, 0, 7),
        (0, 0, 8),
    ]


def test_block_overlap_covers_custom_window_frames(messy):
    def derive(window):
        epoch_day = unix_date("date")
        return {
            "month": window.rolling_mean(epoch_day, 30),
            "later": window.lead(epoch_day, 45),
        }

    unsplit, split = (
        series.derive_series_columns(messy, derive, lit(True), LOAD_ORDER, limit)
        for limit in (10_000, 0)
    )
    assert not unsplit.dropna(subset=["month", "later"]).isEmpty()
    assert_same_rows(split, unsplit)


def revise(silver, changed):
    """Return the incrementally recomputed feature rows and the months read to compute them."""
    months_read = []

    def read_around(keys):
        months_read.extend(
            sorted({f"{month:%Y-%m}" for (month,) in tuples(keys, "date")})
        )
        return silver.filter(date_format("date", "yyyy-MM").isin(months_read))

    return revised_features(read_around, station_months(silver), changed), months_read


@pytest.mark.parametrize("seed", range(4))
def test_incremental_update_matches_full_recompute(spark, seed):
    rows = messy_silver_rows(
        seed, {f"S{size}": size for size in range(3, 250, 12)}, span=300
    )
    before = {(row["station_id"], row["date"]): row for row in rows}
    change_counts = {f"S{size}": 1 + size % 2 for size in range(3, 260, 3)}
    changes = messy_silver_rows(seed + 100, change_counts, span=300)
    after = before | {(row["station_id"], row["date"]): row for row in changes}
    removed = {
        key: after.pop(key) for key in sorted(after)[seed::97] + sorted(after)[-40:]
    }

    def index_rows(features):
        gold = records(features.select(GOLD.names))
        return {(row["station_id"], row["date"]): row for row in gold}

    old, new = (history(spark, snapshot.values()) for snapshot in (before, after))
    revised, _ = revise(new, history(spark, [*changes, *removed.values()]))
    retained = {
        key: row
        for key, row in index_rows(add_features(old)).items()
        if key not in removed
    }
    assert retained | index_rows(revised) == index_rows(add_features(new))


@pytest.mark.parametrize(
    ("rain", "changed", "months"),
    [([170], 200, [6, 7]), ([5], 200, range(1, 8)), ([50, 130], 70, range(2, 6))],
)
def test_incremental_update_reads_only_months_spanned_by_dry_spell(
    spark, rain, changed, months
):
    days = range(1, 201)
    silver = history(
        spark, silver_rows(days, precip_mm=[9.0 * (n in rain) for n in days])
    )
    revised, months_read = revise(silver, history(spark, silver_rows([changed])))
    assert months_read == [f"2026-{month:02d}" for month in months]
    assert tuples(revised, "date", "dry_days")[0] == (
        day(changed - 1),
        changed - 1 - rain[0],
    )
    assert revise(silver, history(spark, []))[0].isEmpty()


def test_incremental_update_skips_months_between_distant_changes(spark):
    days = range(1, 366)
    silver = history(
        spark, silver_rows(days, precip_mm=[9.0 * (n % 10 == 0) for n in days])
    )
    _, months_read = revise(silver, history(spark, silver_rows([45, 365])))
    assert months_read == [f"2026-{month:02d}" for month in (1, 2, 3, 11, 12)]
