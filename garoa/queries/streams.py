"""Streaming queries that process all available input and return the contents of the sink."""

from pyspark.sql import DataFrame, SparkSession

from garoa.plans import live, refresh
from garoa.plans.lake import Lake
from garoa.queries.models import build_lake_with_model
from garoa.schemas import DAILY_MEASURES, STATION_DAY_KEY
from garoa.sources.tables import read_table, table_path
from garoa.streaming import files, forecasts, readings, weather_api
from garoa.streaming.runner import FileStreamSource


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station files into silver, loading each file once, and return the table."""
    lake = Lake.temporary(spark)
    bronze = FileStreamSource(table_path(data_dir, "station_files"))
    files.start_file_loads(
        bronze, read_table(spark, data_dir, "stations"), lake
    ).awaitTermination()
    return files.file_silver(spark, lake).read()


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into the cleaned hourly readings table and return the table."""
    lake = Lake.temporary(spark)
    feed = FileStreamSource(table_path(data_dir, "hourly_readings"))
    readings.start_reading_upserts(spark, feed, lake).awaitTermination()
    return live.live_readings(spark, lake).read()


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streaming readings into daily measures per station."""
    lake = Lake.temporary(spark)
    feed = FileStreamSource(table_path(data_dir, "hourly_readings"))
    readings.start_daily_rollup(spark, feed, lake).awaitTermination()
    return (
        readings.running_days(spark, lake)
        .read()
        .select(*STATION_DAY_KEY, *DAILY_MEASURES)
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's running share of missing data and its latest reading and rain times."""
    lake = Lake.temporary(spark)
    feed = FileStreamSource(table_path(data_dir, "hourly_readings"))
    readings.start_station_status(spark, feed, lake).awaitTermination()
    return readings.status_table(spark, lake).read()


def stream_api_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather API responses into a daily table, using the latest revision of each hour."""
    lake = Lake.temporary(spark)
    responses = FileStreamSource(table_path(data_dir, "api_responses"))
    weather_api.start_api_refresh(spark, responses, lake).awaitTermination()
    return weather_api.api_days(spark, lake).read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in micro-batches into a lake seeded with daily history and return gold."""
    lake = Lake.temporary(spark)
    feed = FileStreamSource(table_path(data_dir, "hourly_readings"))
    refresh.seed_silver(read_table(spark, data_dir, "weather_daily"), lake)
    catalog = read_table(spark, data_dir, "stations")
    readings.start_lake_refresh(feed, catalog, lake).awaitTermination()
    return live.get_or_build_live_gold(spark, lake).drop("source")


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming forecast request once with the saved random forest."""
    lake = build_lake_with_model(spark, data_dir)
    gold = lake.gold.read(spark)
    requests = FileStreamSource(table_path(data_dir, "forecast_requests"))
    forecasts.start_forecast_serving(
        requests, gold, lake, lake.gold.version(spark)
    ).awaitTermination()
    return forecasts.answer_log(gold, lake).read()
