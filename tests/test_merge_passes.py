"""A multi-pass merge into live silver does not repeat work across passes."""

from pyspark.sql.functions import col, lit

from garoa.plans import live, refresh
from garoa.sources import keyed_table
from tests.builders import day, history, silver_rows
from tests.compare import tuples
from tests.shuffles import shuffled_rows

DAYS = (1, 40, 70)


def test_multi_pass_merge_does_not_shuffle_unaffected_stations(
    spark, lake, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed_table, "_BYPASS_BYTES", 0)
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_HASHES", 2)
    codes = [f"S{number}" for number in range(200)]
    history_df = history(
        spark, [row for code in codes for row in silver_rows(DAYS, station_id=code)]
    )
    refresh.seed_silver(history_df, lake)
    incoming_df = history_df.filter("station_id = 'S1'").withColumn(
        "source", lit("station")
    )
    update_condition = col("stored_source") == live.HISTORY
    with shuffled_rows(spark) as shuffled:
        live.change_silver(
            incoming_df, lake, update_condition, history_df.filter("station_id = 'S0'")
        )
    assert sum(shuffled) < len(codes)

    expected = [(code, day(number), "kept") for code in codes[2:] for number in DAYS]
    expected += [("S1", day(number), "updated") for number in DAYS]
    stored_df = live.live_silver(spark, lake).read()
    assert tuples(stored_df, "station_id", "date", "action") == sorted(expected)
