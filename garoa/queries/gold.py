"""Queries that build, publish and inspect the gold feature table."""

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import continuity, lookup
from garoa.operators.daily import deduplicate_station_days
from garoa.operators.features import build_calendar_gold, build_gold
from garoa.operators.ordering import top_rows
from garoa.operators.readings import is_late
from garoa.plans import backfill, layers, live, refresh, withdrawal
from garoa.plans.forecasting import OBSERVED_FIELDS
from garoa.plans.lake import Lake
from garoa.plans.publishing import publish_gold
from garoa.schemas import STATION_DAY_KEY
from garoa.sources.tables import read_table, table_path

LOAD_ORDER = ("record_id",)
PREVIEW_ROWS = 5


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold as a lazy view over the daily table, so unused columns are pruned."""
    return build_gold(read_table(spark, data_dir, "weather_daily"), LOAD_ORDER)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold from the daily table: label, lags, rolling windows, dry streak and seasonality."""
    return layers.write_gold(
        read_table(spark, data_dir, "weather_daily"), Lake.temporary(spark)
    )


def calendar_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold by calendar day, so features never span date gaps and labels are never imputed."""
    history = read_table(spark, data_dir, "weather_daily")
    return build_calendar_gold(deduplicate_station_days(history, LOAD_ORDER))


def quality_gated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold from the hourly feed, excluding stations with over 30% missing data."""
    return layers.write_gated_gold(
        read_table(spark, data_dir, "hourly_readings"),
        read_table(spark, data_dir, "stations"),
        Lake.temporary(spark),
    )


def lake_build_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from the ZIP archives and return the written gold."""
    lake = Lake.temporary(spark)
    catalog = read_table(spark, data_dir, "stations")
    layers.build_lake(
        spark, lake, catalog, archives=table_path(data_dir, "station_archives")
    )
    return lake.gold.read(spark)


def quality_gated_lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, excluding stations with over 30% missing data, and report per station."""
    lake = Lake.temporary(spark)
    catalog = read_table(spark, data_dir, "stations")
    return layers.build_gated_lake(
        spark, lake, catalog, table_path(data_dir, "station_archives")
    )


def build_refreshed_lake(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> Lake:
    """Load the daily history, feed and API data into live silver in ``lake`` or a new lake."""
    lake = lake or Lake.temporary(spark)
    refresh.seed_silver(read_table(spark, data_dir, "weather_daily"), lake)
    refresh.merge_api_responses(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "stations"),
        lake,
        read_table(spark, data_dir, "hourly_readings"),
    )
    return lake


def lake_refresh_with_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and API data into the history and return gold with each row's source."""
    return live.get_or_build_live_gold(spark, build_refreshed_lake(spark, data_dir))


def late_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from on-time readings, then update it incrementally with late-arriving ones."""
    lake = Lake.temporary(spark)
    catalog = read_table(spark, data_dir, "stations")
    feed = read_table(spark, data_dir, "hourly_readings")
    refresh.seed_silver(read_table(spark, data_dir, "weather_daily"), lake)
    refresh.fold_hours(catalog, lake, feed.filter(~is_late()))
    live.get_or_build_live_gold(spark, lake)
    refresh.fold_hours(catalog, lake, feed.filter(is_late()))
    return refresh.read_current_gold(spark, lake)


def lake_quality_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge stations that fail the quality gate from a refreshed lake and report per station."""
    lake = build_refreshed_lake(spark, data_dir)
    live.get_or_build_live_gold(spark, lake)
    return withdrawal.purge_rejected_stations(
        read_table(spark, data_dir, "hourly_readings"), lake
    )


def gated_rebuild_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from all station files, rebuild with the quality gate, and return live gold."""
    lake = Lake.temporary(spark)
    catalog = read_table(spark, data_dir, "stations")
    layers.write_silver(read_table(spark, data_dir, "station_files"), catalog, lake)
    refresh.sync_live_from_silver(spark, lake)
    live.get_or_build_live_gold(spark, lake)
    layers.build_gated_lake(
        spark, lake, catalog, bronze=table_path(data_dir, "station_files")
    )
    return refresh.read_current_gold(spark, lake)


def lake_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from archives, files and older exports, and return gold with each row's source."""
    lake = Lake.temporary(spark)
    refresh.seed_silver(read_table(spark, data_dir, "weather_daily"), lake)
    return backfill_lake(spark, data_dir, lake)


def backfill_lake(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Backfill ``lake`` from the archives, files and exports in ``data_dir`` and return gold."""
    return backfill.backfill_history(
        read_table(spark, data_dir, "stations"),
        lake,
        archives=read_table(spark, data_dir, "station_archives"),
        files=read_table(spark, data_dir, "station_files"),
        exports=read_table(spark, data_dir, "daily_csv_files"),
    )


def lake_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from existing bronze files and return each layer's size."""
    lake = Lake.temporary(spark)
    catalog = read_table(spark, data_dir, "stations")
    return layers.build_lake(
        spark, lake, catalog, bronze=table_path(data_dir, "station_files")
    )


def publish_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold as an external table and read it back from the Spark catalog."""
    return spark.table(publish_gold(gold_rows(spark, data_dir), Lake.temporary(spark)))


def gold_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily rows dropped when building gold, by station and reason."""
    return continuity.audit_dropped_gold_rows(
        read_table(spark, data_dir, "weather_daily"), LOAD_ORDER
    )


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five gold rows, sorted by station, date and load order."""
    return top_rows(
        gold_rows(spark, data_dir), [*STATION_DAY_KEY, *LOAD_ORDER], PREVIEW_ROWS
    )


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest gold row, which is the input to its default forecast."""
    return lookup.get_latest_observations(gold_rows(spark, data_dir), LOAD_ORDER)


def observation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the gold row for each forecast request, with an error message if none matches."""
    requests = read_table(spark, data_dir, "forecast_requests")
    silver = lookup.prefilter_requested_stations(
        read_table(spark, data_dir, "weather_daily"), requests
    )
    observations = build_gold(silver, LOAD_ORDER).select(
        *LOAD_ORDER, "station_id", "codigo_ibge", "municipio", "date", *OBSERVED_FIELDS
    )
    return lookup.lookup_observations(requests, observations, LOAD_ORDER)
