"""Tests that forecasting prefilters to the requested days, regardless of request volume."""

from garoa.models.bundle import save_bundle
from garoa.operators import lookup, relational
from garoa.plans import forecasting
from garoa.schemas import FORECAST_REQUESTS
from garoa.session import create_small_df
from tests.builders import day, history, synthetic_gold, silver_rows
from tests.compare import tuples
from tests.shuffles import shuffled_rows


def test_large_request_batch_shuffles_only_requested_rows(
    spark, lake, small_forest, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_HASHES", 0)
    gold = lake.gold.write_parquet(synthetic_gold(spark).coalesce(1))
    save_bundle(spark, small_forest, lake.bundle)
    station_days = tuples(gold, "station_id", "date")
    code, first_date = station_days[0]
    last_date = max(date for station, date in station_days if station == code)
    rows = [
        (1, code.lower(), first_date),
        (2, code, None),
        (3, code, day(-5000)),
        (4, "none", None),
    ]
    requests = create_small_df(spark, rows, FORECAST_REQUESTS)
    with shuffled_rows(spark) as shuffle_counts:
        responses = forecasting.write_forecast_responses(requests, gold, lake)
    assert max(shuffle_counts) < len(station_days) / 10
    assert tuples(responses, "request_id", "error", "data_observacao") == [
        (1, None, first_date),
        (2, None, last_date),
        (3, lookup.DATE_NOT_FOUND, None),
        (4, lookup.STATION_NOT_FOUND, None),
    ]


def test_prefilter_keeps_latest_day_for_all_station_id_case_variants(spark):
    history_df = history(
        spark, silver_rows([1, 2, 3]) + silver_rows([2, 3], station_id="t001")
    )
    filtered_rows = tuples(
        lookup.prefilter_requested_days(history_df), "station_id", "date"
    )
    assert filtered_rows == [("T001", day(3)), ("t001", day(3))]


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(relational, "_SIEVE_WORDS", 100)
    filtered_df = relational.bloom_filter_by_keys(
        spark.range(20_000), spark.range(600), ["id"]
    )
    assert filtered_df.filter("id < 600").count() == 600 and filtered_df.count() < 1_500
