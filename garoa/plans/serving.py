"""Jobs that serve a consistent gold snapshot to all consumers and monitor feature drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from garoa.models.preparation import HOLDOUT_START, split_by_time
from garoa.operators.drift import compute_ks_distances
from garoa.operators.relational import count_by_station
from garoa.plans import forecasting, live, publishing, refresh, training
from garoa.plans.lake import Lake
from garoa.schemas import FEATURES
from garoa.session import materialize
from garoa.sources.storage import require_path


def serve_current_gold(
    spark: SparkSession,
    lake: Lake,
    cutoff: date = HOLDOUT_START,
    namespace: str = publishing.NAMESPACE,
) -> DataFrame:
    """Publish the current gold, retrain the random forest, and forecast with the saved bundle.

    The lake's lease is held throughout, so no refresh can run between the three steps. Returns
    one row per station with its published totals, train and test row counts, and forecast.
    """
    with lake.writing(spark):
        refresh.sync_live_from_silver(spark, lake)
        require_path(spark, live.live_silver(spark, lake).path, "silver")
        gold = refresh.read_current_gold(spark, lake)
        published = spark.table(publishing.publish_gold(gold, lake, namespace))
        training.export_forest(gold, lake, cutoff)
        forecasts = forecasting.write_bulletin(spark, lake)

        train, test = split_by_time(gold, cutoff)
        forecast_cols = (
            "station_id",
            "date",
            "source",
            "dry_days",
            "probability",
            "will_rain",
        )
        return materialize(
            published.groupBy("station_id")
            .agg(
                count("*").alias("published_rows"),
                F.sum("precip_mm").alias("precip_total_mm"),
            )
            .join(count_by_station(train, "train_rows"), "station_id", "left")
            .join(count_by_station(test, "test_rows"), "station_id", "left")
            .fillna(0, ["train_rows", "test_rows"])
            .join(forecasts.select(*forecast_cols), "station_id", "left")
        )


def compute_feature_drift(
    baseline_gold: DataFrame, lake: Lake, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Compute the KS distance between newly ingested and training rows, per source and feature.

    The training rows are those before ``cutoff`` in ``baseline_gold``, the gold table that the
    model was trained on.
    """
    train, _ = split_by_time(baseline_gold, cutoff)
    new_rows = live.get_or_build_live_gold(train.sparkSession, lake).filter(
        col("source") != live.HISTORY
    )
    return compute_ks_distances(train, new_rows, "source", FEATURES)
