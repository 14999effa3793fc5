"""A folder of input tables, each stored as ``NAME.parquet`` (one file or a folder of parts)."""

from pyspark.sql import DataFrame, SparkSession

from garoa import schemas

TABLE_SCHEMAS = {
    "stations": schemas.CATALOG,
    "station_archives": schemas.ARCHIVES,
    "station_files": schemas.RAW_FILES,
    "hourly_readings": schemas.READINGS,
    "weather_daily": schemas.SILVER_HISTORY,
    "daily_csv_files": schemas.TEXT_FILES,
    "api_responses": schemas.API_RESPONSES,
    "crop_yields": schemas.CROPS,
    "crop_files": schemas.TEXT_FILES,
    "forecast_requests": schemas.FORECAST_REQUESTS,
    "model_scores": schemas.MODEL_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
