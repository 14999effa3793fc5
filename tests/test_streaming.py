"""Tests that streams match their batch jobs regardless of arrival order, batching or restarts.

The tests split their input into three micro-batches and inject one failure right after a batch is
written, so that Spark replays that batch on restart.
"""

import os
import random
from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from garoa.models.bundle import save_bundle
from garoa.plans import live, refresh
from garoa.queries import silver_sql, streams_sql
from garoa.schemas import DAILY_MEASURES, FORECAST_REQUESTS, STATION_DAY_KEY
from garoa.session import create_small_df
from garoa.streaming import files, forecasts, readings, weather_api
from garoa.streaming.runner import FileStreamSource
from tests import builders
from tests.builders import (
    api_body,
    at,
    catalog,
    day,
    feed,
    reading,
    response,
    station_file,
)
from tests.compare import assert_matches_sql, tuples


@dataclass(frozen=True)
class FlakyFileStreamSource(FileStreamSource):
    """File source that fails once, after batch 1 is processed but before Spark commits it."""

    handled: list = field(default_factory=list)

    def start(self, stream, handle_batch, *args, **options):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            self.handled.append(batch_id)
            if self.handled == [0, 1]:
                raise InterruptedError("stopped by the test")

        return super().start(stream, handle_then_fail, *args, **options)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that streams three batches: DataFrames or dicts of file name to bytes."""

    def run_stream(batches, start_query):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = FlakyFileStreamSource(str(input_dir))
        for batch_id, batch in enumerate(batches):
            if isinstance(batch, dict):
                for name, content in batch.items():
                    (input_dir / name).write_bytes(content)
                    # Give each batch an older modification time than the previous one.
                    os.utime(input_dir / name, (1e9 / (batch_id + 1),) * 2)
            else:
                pq.write_table(batch.toArrow(), input_dir / f"{batch_id}.parquet")
            if batch_id == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_query(source).awaitTermination()
            else:
                start_query(source).awaitTermination()
        assert source.handled == [0, 1, 1, 2]

    return run_stream


@pytest.fixture(scope="module")
def messy_feed(spark):
    """Return a two-month feed with corrections, duplicates and gaps, and its three batches."""
    rng = random.Random(3)
    rows = [
        reading(
            i,
            rng.choice(
                [None, *(at(n, hour) for n in (30, 31, 32) for hour in (0, 23))]
            ),
            station_id=rng.choice(["T001", "T002", "t001"]),
            received_at=at(rng.randint(33, 36)),
            precip=rng.choice([0.0, 0.1, 2.5, None, -9999.0, float("nan")]),
            temp_hi=rng.randint(100, 300) / 10,
        )
        for i in range(90)
    ]
    rows = rng.sample(rows + rows[:30], 120)
    return feed(spark, rows), [feed(spark, rows[start::3]) for start in range(3)]


def test_hourly_upserts(spark, lake, deliver, messy_feed):
    full_df, batches = messy_feed
    deliver(batches, lambda source: readings.start_reading_upserts(spark, source, lake))
    stored = live.live_readings(spark, lake).read()
    assert_matches_sql(
        stored, streams_sql.STREAM_HOURLY_UPSERT_SQL, hourly_readings=full_df
    )


def test_incremental_rollup_counts_each_row_exactly_once(
    spark, lake, deliver, messy_feed
):
    full_df, batches = messy_feed
    deliver(batches, lambda source: readings.start_daily_rollup(spark, source, lake))
    stored = (
        readings.running_days(spark, lake)
        .read()
        .select(*STATION_DAY_KEY, *DAILY_MEASURES)
    )
    tables = {"hourly_readings": full_df, "stations": catalog(spark)}
    assert_matches_sql(stored, streams_sql.STREAM_DAILY_ROLLUP_SQL, **tables)


def test_station_status(spark, lake, deliver, messy_feed):
    full_df, batches = messy_feed
    deliver(batches, lambda source: readings.start_station_status(spark, source, lake))
    stored = readings.status_table(spark, lake).read()
    assert_matches_sql(
        stored, streams_sql.STREAM_STATION_STATUS_SQL, hourly_readings=full_df
    )


def test_late_readings_update_insert_and_delete_all_affected_gold_rows(
    spark, lake, deliver
):
    history = builders.history(
        spark,
        builders.silver_rows([n for n in range(1, 70) if n != 20])
        + builders.silver_rows(range(24, 33), station_id="T002")
        + builders.silver_rows(range(1, 12), station_id="untouched"),
    )
    new_days = [reading(n, at(n), pressure=1000.0 + n) for n in range(68, 74)]
    new_station = [reading(100 + n, at(n), "X9") for n in range(1, 9)]
    late_rain = reading(200, at(20), received_at=at(80), precip=9.0)
    stale = reading(201, at(20), received_at=at(21), precip=0.0)
    # This reading deletes T002's only gold row in February.
    null_pressure = reading(202, at(32), "T002", pressure=None)
    batches = [
        new_days + new_station[3:],
        [late_rain, *new_station[:3]],
        [stale, null_pressure],
    ]

    refresh.seed_silver(history, lake)
    deliver(
        [feed(spark, batch) for batch in batches],
        lambda source: readings.start_lake_refresh(source, catalog(spark), lake),
    )
    full_df = feed(spark, [row for batch in batches for row in batch])
    tables = {
        "hourly_readings": full_df,
        "weather_daily": history,
        "stations": catalog(spark),
    }
    silver_query = f"SELECT * EXCLUDE (action) FROM ({silver_sql.SILVER_UPSERT_SQL})"
    silver = live.live_silver(spark, lake).read().drop("source", "action")
    assert_matches_sql(silver, silver_query, **tables)
    gold = live.live_gold(spark, lake).read().drop("source")
    assert_matches_sql(gold, streams_sql.INCREMENTAL_REFRESH_SQL, **tables)


def test_api_revision_lowers_daily_total_and_stale_values_are_ignored(
    spark, lake, deliver
):
    rainy_body = api_body([at(1, 0), at(1, 1), at(2)], precipitation=[5, 5, 5])
    original = response(1, rainy_body, fetched_at=at(3))
    revision = response(2, api_body([at(1, 1)], precipitation=[None]), fetched_at=at(5))
    stale = response(
        3, api_body([at(1, 1), at(1, 2)], precipitation=[9, 1]), fetched_at=at(4)
    )
    batches = [[original, revision], [response(4, "", status=502)], [stale]]
    deliver(
        [builders.responses(spark, batch) for batch in batches],
        lambda source: weather_api.start_api_refresh(spark, source, lake),
    )
    daily = weather_api.api_days(spark, lake).read()
    assert tuples(daily, "date", "hour_count", "precip_mm") == [
        (day(1), 3, 6.0),
        (day(2), 1, 5.0),
    ]
    rejected = spark.read.parquet(lake.rejected("arriving_responses"))
    assert tuples(rejected, "response_id", "http_status") == [(4, 502)]


def test_each_file_is_loaded_exactly_once_regardless_of_modification_time(
    spark, lake, deliver
):
    valid_csv = station_file()
    batches = [
        {"bad.csv": b"x"},
        {"a.csv": valid_csv, "a.txt": b"x"},
        {"copy.csv": valid_csv},
    ]
    deliver(
        batches, lambda source: files.start_file_loads(source, catalog(spark), lake)
    )
    full_df = builders.files(spark, batches[0] | batches[1] | batches[2])
    tables = {"station_files": full_df, "stations": catalog(spark)}
    silver = files.file_silver(spark, lake).read()
    assert_matches_sql(silver, streams_sql.STREAM_BRONZE_TO_SILVER_SQL, **tables)
    rejected = spark.read.parquet(lake.rejected("arriving_files"))
    assert tuples(rejected) == [
        ("a.txt", "wrong_suffix", 1),
        ("bad.csv", "too_short", 0),
    ]


def test_each_request_is_served_exactly_once(
    spark, lake, deliver, small_forest, tmp_path
):
    gold = builders.synthetic_gold(spark)
    with pytest.raises(FileNotFoundError, match="model bundle"):
        forecasts.start_forecast_serving(FileStreamSource(str(tmp_path)), gold, lake)

    save_bundle(spark, small_forest, lake.bundle)
    batches = [
        [(1, "s0", day(1))],
        [(2, "S0", day(1)), (3, "nowhere", None)],
        [(4, "S0", day(-5))],
    ]
    deliver(
        [create_small_df(spark, batch, FORECAST_REQUESTS) for batch in batches],
        lambda source: forecasts.start_forecast_serving(source, gold, lake),
    )
    scored = small_forest.score(gold.filter("record_id = 0"))
    (forecast,) = tuples(scored, "probability", "will_rain", "status")
    assert tuples(forecasts.answer_log(gold, lake).read()) == [
        (1, None, 0, "S0", day(1), *forecast),
        (2, None, 0, "S0", day(1), *forecast),
        (3, "station not found", *[None] * 6),
        (4, "date not found", *[None] * 6),
    ]


def test_backlog_is_processed_in_bounded_batches(spark, lake, messy_feed, tmp_path):
    full_df, _ = messy_feed
    full_df.repartition(3).write.parquet(str(tmp_path / "feed.parquet"))
    source = FileStreamSource(str(tmp_path / "feed.parquet"), max_batch_bytes=1)
    query = readings.start_reading_upserts(spark, source, lake)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    stored = live.live_readings(spark, lake).read()
    assert_matches_sql(
        stored, streams_sql.STREAM_HOURLY_UPSERT_SQL, hourly_readings=full_df
    )
