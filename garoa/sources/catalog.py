"""The station catalog, which also determines which stations are extracted from an archive."""

from pyspark.sql import DataFrame, SparkSession

from garoa.operators.relational import require_columns
from garoa.schemas import CATALOG
from garoa.sources.locale_csv import read_locale_csv
from garoa.sources.raw_files import is_table


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the station catalog from Parquet or decimal-comma CSV."""
    if is_table(path):
        return require_columns(spark.read.parquet(path), CATALOG.names).to(CATALOG)
    return read_locale_csv(spark, path, CATALOG)
