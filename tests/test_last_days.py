"""Latest-row lookups prefilter to each station's latest date to avoid sorting all its rows."""

from garoa.operators import lookup
from garoa.operators.relational import last_per_key
from garoa.plans import live, refresh
from tests.builders import day, history, silver_rows
from tests.compare import tuples


def test_altitudes_and_latest_observations_prefilter_to_latest_date(
    spark, lake, monkeypatch
):
    input_counts = []

    def spy_last_per_key(rows, keys, order):
        input_counts.append(rows.count())
        return last_per_key(rows, keys, order)

    monkeypatch.setattr(refresh, "last_per_key", spy_last_per_key)
    monkeypatch.setattr(lookup, "last_per_key", spy_last_per_key)
    rows = silver_rows(range(1, 21), altitude=1.0) + silver_rows([20], altitude=2.0)
    rows += silver_rows(range(1, 11), station_id="t001", altitude=3.0)
    refresh.seed_silver(history(spark, rows), lake)
    expected = [("T001", day(20), 2.0), ("t001", day(10), 3.0)]
    assert tuples(live.live_altitudes(spark, lake).read()) == expected
    assert (
        tuples(
            live.get_or_build_latest_observations(spark, lake),
            "station_id",
            "date",
            "altitude",
        )
        == expected
    )
    assert input_counts == [3, 2]


def test_prefilter_latest_days_handles_null_station_id_or_date(spark):
    rows = silver_rows([1, 2], station_id=None) + silver_rows([1], date=None)
    assert tuples(lookup.prefilter_latest_days(history(spark, rows)), "record_id") == [
        (2,),
        (3,),
    ]
