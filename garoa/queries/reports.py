"""Profiling queries for the gold table: data quality, station coverage and distributions."""

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import distributions, profiling
from garoa.queries.gold import LOAD_ORDER, gold_rows
from garoa.schemas import LABEL


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's size, date range and next-day rain rate, as raw values and formatted text."""
    return profiling.dataset_overview(gold_rows(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight quality metrics for gold, including size, duplicate keys and missing values."""
    return profiling.quality_summary(gold_rows(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the gold columns that have missing values by descending missing count."""
    return profiling.missing_report(gold_rows(spark, data_dir))


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monitored stations with their municipality and coordinates."""
    return profiling.station_list(gold_rows(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's date range and row count in gold."""
    return profiling.station_coverage(gold_rows(spark, data_dir))


def pressure_change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the 24-hour pressure change by next-day rain label."""
    return distributions.compute_density_by_label(
        gold_rows(spark, data_dir), "pressure_change_24h"
    )


def humidity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of daily humidity by next-day rain label."""
    return distributions.compute_box_stats_by_label(
        gold_rows(spark, data_dir), "humidity_avg"
    )


def approx_humidity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate humidity quartiles by municipality and next-day rain label."""
    gold = gold_rows(spark, data_dir)
    return distributions.approx_quartiles(
        gold, "humidity_avg", by=["codigo_ibge", LABEL]
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select solar radiation, maximum temperature and next-day rain label for a scatter plot."""
    gold = gold_rows(spark, data_dir)
    return distributions.select_scatter_points(
        gold, "solar_radiation", "temp_max", keep=LOAD_ORDER
    )
