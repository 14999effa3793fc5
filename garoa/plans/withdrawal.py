"""Jobs that purge stations and their history from an already built and refreshed lake."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from garoa.models.preparation import HOLDOUT_START, split_by_time
from garoa.operators.quality import MAX_MISSING_PERCENT, station_quality_gate
from garoa.operators.relational import broadcast_if_small, count_by_station
from garoa.plans import live
from garoa.plans.lake import Lake
from garoa.plans.refresh import read_current_gold
from garoa.session import materialize


def exclude_stations(stations: DataFrame, lake: Lake) -> None:
    """Delete the stations' daily rows from the live tables and exclude them from future loads.

    Station IDs are matched exactly. Bronze and the hourly tables are unchanged, and only buckets
    containing these stations are rewritten. Idempotent and safe to retry after an interruption.
    """
    spark = stations.sparkSession
    stations = materialize(stations.select("station_id").distinct())
    with lake.writing(spark):
        live.live_excluded_stations(spark, lake).upsert(stations)
        live.get_or_build_live_gold(spark, lake)
        station_ids = broadcast_if_small(stations)
        months = (
            live.live_months(spark, lake)
            .read()
            .join(station_ids, "station_id", "left_semi")
        )
        candidate_rows = live.live_silver(spark, lake).read_around(months)
        live.delete_station_days(
            candidate_rows.join(station_ids, "station_id", "left_semi"), lake
        )


def reinstate_stations(stations: DataFrame, lake: Lake) -> None:
    """Remove stations from the exclusion list so that future loads and backfills include them."""
    spark = stations.sparkSession
    exclusions = live.live_excluded_stations(spark, lake)
    with lake.writing(spark):
        exclusions.delete(exclusions.read().join(stations, "station_id", "left_semi"))


def purge_rejected_stations(
    feed: DataFrame,
    lake: Lake,
    max_missing_percent: int = MAX_MISSING_PERCENT,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Exclude stations whose ``feed`` fails the quality gate and reinstate those that pass.

    Stations without readings are not evaluated. Returns one row per station in silver before the
    purge, with its gate result, number of days removed, remaining row counts and latest
    observation date.
    """
    spark = feed.sparkSession
    quality_results = materialize(station_quality_gate(feed, max_missing_percent))
    is_kept = col("kept")
    silver = live.live_silver(spark, lake)
    with lake.writing(spark):
        counts_before = materialize(count_by_station(silver.read(), "days_before"))
        lake.list_rejected(
            "withdrawn_stations", quality_results.filter(~is_kept).drop("kept")
        )
        reinstate_stations(quality_results.filter(is_kept), lake)
        exclude_stations(quality_results.filter(~is_kept), lake)

        gold, report = read_current_gold(spark, lake), counts_before
        for station_stats in (
            quality_results,
            count_by_station(silver.read(), "silver_rows"),
            count_by_station(gold, "gold_rows"),
            count_by_station(split_by_time(gold, cutoff)[0], "train_rows"),
            live.get_or_build_latest_observations(spark, lake).selectExpr(
                "station_id", "date AS latest_date"
            ),
        ):
            report = report.join(station_stats, "station_id", "left")
        count_cols = ["silver_rows", "gold_rows", "train_rows"]
        removed_days = (col("days_before") - col("silver_rows")).alias("removed_days")
        report = report.fillna({"kept": True, **dict.fromkeys(count_cols, 0)})
        return materialize(
            report.select(
                "station_id",
                "missing_share",
                is_kept,
                removed_days,
                *count_cols,
                "latest_date"
            )
        )
