"""Data quality checks for the hourly feed and the silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from garoa.functions.weather import observed
from garoa.operators.daily import aggregate_hourly_to_daily
from garoa.operators.readings import missing_cells, with_date
from garoa.operators.relational import lookup_join, require_columns
from garoa.operators.stations import UNMAPPED_MUNICIPALITY
from garoa.schemas import HOURLY_MEASURES, SILVER, STATION_DAY_KEY

# Stations missing more than this percentage of their hourly values are excluded from the models.
MAX_MISSING_PERCENT = 30

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def cell_counts() -> dict[str, Column]:
    """Return aggregate expressions counting the total and missing measure values in hourly rows."""
    return {
        "cell_count": F.count("*") * len(HOURLY_MEASURES),
        "missing_cells": F.sum(missing_cells()),
    }


def _passes_quality_gate(max_missing_percent: int) -> Column:
    # Use integer arithmetic so that rounding error cannot reject a station exactly at the limit.
    return col("missing_cells") * 100 <= col("cell_count") * max_missing_percent


def _with_quality_gate_result(counts: DataFrame, max_missing_percent: int) -> DataFrame:
    missing_share = col("missing_cells") / col("cell_count")
    return counts.withColumns(
        {
            "missing_share": missing_share,
            "kept": _passes_quality_gate(max_missing_percent),
        }
    )


def station_quality_gate(
    feed: DataFrame, max_missing_percent: int = MAX_MISSING_PERCENT
) -> DataFrame:
    """Compute each station's missing-value rate over its received rows, and whether it passes."""
    counts = [count.alias(name) for name, count in cell_counts().items()]
    return _with_quality_gate_result(
        feed.groupBy("station_id").agg(*counts), max_missing_percent
    )


def aggregate_daily_with_cell_counts(feed: DataFrame) -> DataFrame:
    """Aggregate daily measures and quality gate counts in a single pass over the feed.

    Rows with a null timestamp count towards the quality gate, so they are kept under a null date.
    """
    return aggregate_hourly_to_daily(
        feed.withColumn("date", col("ts").cast("date")), **cell_counts()
    )


def quality_gate_from_daily(
    days: DataFrame, max_missing_percent: int = MAX_MISSING_PERCENT
) -> DataFrame:
    """Compute :func:`station_quality_gate` from :func:`aggregate_daily_with_cell_counts` output."""
    counts = [F.sum(name).alias(name) for name in ("cell_count", "missing_cells")]
    return _with_quality_gate_result(
        days.groupBy("station_id").agg(*counts), max_missing_percent
    )


def station_status(
    feed: DataFrame, max_missing_percent: int = MAX_MISSING_PERCENT
) -> DataFrame:
    """Return each station's quality gate result and its latest reading and rain timestamps.

    Supports both batch and streaming input.
    """
    return (
        feed.groupBy("station_id")
        .agg(
            *(count.alias(name) for name, count in cell_counts().items()),
            F.max("ts").alias("last_ts"),
            F.max(when(observed(col("precip")) > 0, col("ts"))).alias("last_rain_ts"),
        )
        .withColumn("kept", _passes_quality_gate(max_missing_percent))
        .select(
            "station_id",
            "cell_count",
            "missing_cells",
            "kept",
            "last_ts",
            "last_rain_ts",
        )
    )


def profile_feed(feed: DataFrame) -> DataFrame:
    """Count rows and missing values per day, and estimate the distinct stations and readings.

    The estimates use mergeable HyperLogLog sketches, so only a few kilobytes per day are shuffled.
    """

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        with_date(feed)
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(missing_cells()).alias("missing_cells"),
            estimate_distinct("station_id").alias("station_estimate"),
            estimate_distinct("station_id", "ts").alias("key_estimate"),
        )
    )


def find_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Find duplicate station-day keys. A ``version_count`` of 1 indicates exact duplicates."""
    versions = silver.groupBy(*SILVER.names).agg(
        F.count("*").alias("copies"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
    return (
        versions.groupBy(*STATION_DAY_KEY)
        .agg(
            (F.sum("copies") - 1).alias("extra_rows"),
            F.count("*").alias("version_count"),
            F.min("first_record_id").alias("first_record_id"),
            F.max("last_record_id").alias("last_record_id"),
        )
        .filter(col("extra_rows") > 0)
    )


def find_silver_violations(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a row per record and violated rule. Raise if silver is empty or lacks key columns."""
    require_columns(silver, ["record_id", "codigo_ibge", *STATION_DAY_KEY])
    if silver.isEmpty():
        raise ValueError("silver is empty")
    duplicate_keys = (
        silver.groupBy(*STATION_DAY_KEY)
        .agg(F.min("record_id").alias("first_record_id"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    known_stations = catalog.select("station_id", lit(True).alias("in_catalog"))
    rules = {
        "unmapped_municipality": col("codigo_ibge") <= UNMAPPED_MUNICIPALITY,
        "unknown_station": isnull("in_catalog"),
        "repeated_key": col("record_id") > col("first_record_id"),
    }
    violated_rule = explode(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    return (
        lookup_join(
            silver.join(known_stations, "station_id", "left"),
            duplicate_keys,
            STATION_DAY_KEY,
            "left",
        )
        .select("record_id", violated_rule.alias("rule"), *STATION_DAY_KEY)
        .filter(isnotnull("rule"))
    )
