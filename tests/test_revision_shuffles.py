"""Tests that recomputing gold shuffles only the affected months, regardless of their number."""

from garoa.operators import relational
from garoa.operators.features import add_features, revised_features, station_months
from tests.builders import history, silver_rows
from tests.compare import tuples
from tests.shuffles import shuffled_rows


def test_large_revision_does_not_shuffle_unaffected_stations(
    spark, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
    rows = [
        row
        for code in range(40)
        for row in silver_rows(range(1, 31), station_id=f"S{code}")
    ]
    silver = history(spark, rows).drop("record_id")
    station_df = silver.filter("station_id = 'S7'")
    with shuffled_rows(spark) as shuffle_row_counts:
        changed_keys = station_df.select("station_id", "date")
        revised = revised_features(
            lambda _: silver, station_months(silver), changed_keys
        )
        actual = tuples(revised)
    assert max(shuffle_row_counts) < len(rows) / 10
    assert actual == tuples(add_features(station_df), *revised.columns)
