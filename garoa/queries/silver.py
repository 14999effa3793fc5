"""Queries that clean hourly data, aggregate it by day and validate the result."""

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import continuity, daily, features, outages, quality, readings
from garoa.plans import layers, live, refresh
from garoa.plans.lake import Lake
from garoa.schemas import STATION_DAY_KEY, STATION_TIME_KEY
from garoa.sources import weather_api
from garoa.sources.tables import read_table, table_path


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per station and timestamp, with sentinel values set to null."""
    return readings.get_latest_readings(read_table(spark, data_dir, "hourly_readings"))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly feed into eight measures per station-day, without deduplicating."""
    return daily.aggregate_hourly_to_daily(
        readings.with_date(read_table(spark, data_dir, "hourly_readings"))
    )


def station_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's share of missing hourly values and whether it is at most 30%."""
    return quality.station_quality_gate(read_table(spark, data_dir, "hourly_readings"))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals longer than 24 hours in which a station's sensor reported no values."""
    return outages.find_sensor_outages(current_readings(spark, data_dir))


def late_reading_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station-months that a refresh must reread because of late-arriving readings."""
    feed = read_table(spark, data_dir, "hourly_readings")
    columns = [*STATION_DAY_KEY, "precip_mm"]
    updates = daily.aggregate_hourly_to_daily(
        readings.with_date(readings.get_latest_readings(feed))
    ).select(columns)
    history = daily.deduplicate_station_days(
        read_table(spark, data_dir, "weather_daily"), ["record_id"]
    )
    merged = updates.union(
        history.join(updates, list(STATION_DAY_KEY), "left_anti").select(columns)
    )
    affected_days = refresh.get_affected_station_days(feed.filter(readings.is_late()))
    return features.find_affected_months(features.station_months(merged), affected_days)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed by day: rows, missing data and approximate distinct stations and readings."""
    return quality.profile_feed(read_table(spark, data_dir, "hourly_readings"))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver from the raw station files: one row per valid file and date."""
    return layers.write_silver(
        read_table(spark, data_dir, "station_files"),
        read_table(spark, data_dir, "stations"),
        Lake.temporary(spark),
    )


def multi_source_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one daily table from the feed and the weather API, with each row's source."""
    return layers.write_silver_by_source(
        read_table(spark, data_dir, "hourly_readings"),
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "stations"),
        Lake.temporary(spark),
    )


def gap_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily measures, filling hours that have no station reading from the weather API."""
    api_readings = weather_api.station_hours(
        read_table(spark, data_dir, "api_responses")
    )
    return daily.build_gap_filled_daily(
        read_table(spark, data_dir, "hourly_readings"), api_readings
    )


def api_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build API requests to backfill catalog stations' missing hours in the feed's date range."""
    feed = read_table(spark, data_dir, "hourly_readings")
    api_readings = weather_api.station_hours(
        read_table(spark, data_dir, "api_responses")
    )
    existing_keys = feed.select(*STATION_TIME_KEY).unionByName(
        api_readings.select(*STATION_TIME_KEY)
    )
    catalog = read_table(spark, data_dir, "stations")
    return continuity.build_backfill_requests(
        existing_keys, catalog, *continuity.get_feed_date_range(feed)
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's daily aggregates into silver and return all rows with their merge action."""
    lake = Lake.temporary(spark)
    refresh.seed_silver(read_table(spark, data_dir, "weather_daily"), lake)
    feed = read_table(spark, data_dir, "hourly_readings")
    refresh.fold_hours(read_table(spark, data_dir, "stations"), lake, feed)
    return live.live_silver(spark, lake).read().drop("source")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with exact duplicates or conflicting versions in the daily table."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "weather_daily"))


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily records that do not match the catalog or that duplicate a station-day key."""
    # Read without an explicit schema, which would mask a missing column by filling it with nulls.
    history = spark.read.parquet(table_path(data_dir, "weather_daily"))
    return quality.find_silver_violations(
        history, read_table(spark, data_dir, "stations")
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each station's time series."""
    return continuity.find_series_gaps(read_table(spark, data_dir, "weather_daily"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's dry spells, with their length and whether they are ongoing."""
    return continuity.find_dry_spells(read_table(spark, data_dir, "weather_daily"))
