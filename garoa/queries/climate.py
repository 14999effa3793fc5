"""Queries on municipality-level climate and crop yields."""

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import climate
from garoa.plans import publishing
from garoa.plans.ingestion import load_crops
from garoa.plans.lake import Lake
from garoa.queries.gold import gold_rows
from garoa.sources.crop_files import check_crop_files
from garoa.sources.tables import read_table, table_path


def climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time rainfall, rainy days, temperature and solar radiation by municipality."""
    return climate.climate_summary(gold_rows(spark, data_dir))


def precip_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by total precipitation, driest first."""
    return climate.precip_ranking(gold_rows(spark, data_dir))


def monthly_climate_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold table and query it with SQL for monthly climate per municipality."""
    table = publishing.publish_gold(gold_rows(spark, data_dir), Lake.temporary(spark))
    return publishing.query_monthly_climate(spark, table)


def crop_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crop file's delimiter and missing required columns."""
    return check_crop_files(read_table(spark, data_dir, "crop_files"))


def crop_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid crop files into one typed table, which is empty if there are no files."""
    return load_crops(
        spark, [table_path(data_dir, "crop_files")], Lake.temporary(spark)
    )


def crop_climate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crop file record to its municipality's all-time climate summary."""
    return climate.join_crops_with_climate(
        crop_files_load(spark, data_dir), gold_rows(spark, data_dir)
    )


def crop_climate_join_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crop yields to climate aggregates on municipality and year."""
    crops = read_table(spark, data_dir, "crop_yields")
    return climate.join_crops_with_climate(
        crops, gold_rows(spark, data_dir), by_year=True
    )


def crop_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each crop's yield with annual rain, rainy days, temperature and solar radiation."""
    return climate.compute_yield_correlation(crop_climate_join_by_year(spark, data_dir))
