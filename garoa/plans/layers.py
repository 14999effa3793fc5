"""Jobs that rebuild silver and gold from scratch. An interrupted run is safe to retry."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from garoa.operators import quality
from garoa.operators.daily import aggregate_hourly_to_daily, silver_by_source
from garoa.operators.features import build_gold
from garoa.operators.relational import broadcast_if_small
from garoa.operators.stations import DECLARED_COLUMNS, with_station_attributes
from garoa.plans.ingestion import ingest_archives
from garoa.plans.lake import Lake, get_tie_break_columns
from garoa.plans.refresh import sync_live_if_initialized
from garoa.schemas import LABEL, LONG, LINEAGE, SILVER, TEXT, build_schema
from garoa.session import cached, materialize, create_small_df
from garoa.sources import station_files, weather_api
from garoa.sources.bronze import read_bronze
from garoa.sources.bucketed import choose_bucket_count
from garoa.sources.raw_files import file_key, read_files
from garoa.sources.storage import exists

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedFiles:
    """Results of parsing and validating a set of station files."""

    silver: DataFrame
    """One row per usable file and date: the file's key and the silver columns."""
    usable: DataFrame
    """The key and status of each usable file."""
    rejected: DataFrame
    """The key of each rejected file, with the rejection reason in ``status``."""
    days: DataFrame
    """The daily aggregates that ``silver`` is built from, including any requested extras."""


@contextmanager
def cleaned_files(
    files: DataFrame, catalog: DataFrame, **extra_aggs: Column
) -> Iterator[CleanedFiles]:
    """Parse station files and aggregate them by day, reading each file once for all outputs.

    Aggregation is per file, so duplicate or overlapping files produce duplicate station-days
    instead of double-counted values.
    """
    key = file_key(files)
    grain = [*key, "status", "station_id", *DECLARED_COLUMNS, "date"]
    with cached(
        aggregate_hourly_to_daily(station_files.parse_lines(files), grain, **extra_aggs)
    ) as daily:
        valid_days = daily.filter(col("date").isNotNull())
        file_statuses = daily.select(*key, "status").distinct()
        is_usable = col("status") == station_files.STATUS_OK
        yield CleanedFiles(
            silver=with_station_attributes(valid_days, catalog).select(
                *key, *SILVER.names
            ),
            usable=file_statuses.filter(is_usable),
            rejected=file_statuses.filter(~is_usable),
            days=valid_days,
        )


def write_silver(files: DataFrame, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite silver from station files and return it. Fails if no file is usable."""
    with cleaned_files(files, catalog) as cleaned:
        _write_rejected_files(cleaned, lake)
        return _store_silver(cleaned.silver, cleaned, lake)


def _store_silver(silver: DataFrame, cleaned: CleanedFiles, lake: Lake) -> DataFrame:
    """Write silver bucketed by station so that gold can be built without a shuffle."""
    return lake.silver.write(
        silver, choose_bucket_count(silver.sparkSession, cleaned.days.count())
    )


def _write_rejected_files(cleaned: CleanedFiles, lake: Lake) -> None:
    lake.list_rejected("station_files", cleaned.rejected)
    if cleaned.usable.isEmpty():
        raise ValueError(
            f"no usable station file; see {lake.rejected('station_files')}"
        )


def write_gold(silver: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite gold from silver and return it."""
    return lake.gold.write(build_gold(silver, get_tie_break_columns(silver)))


def rebuild_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Overwrite gold from the lake's silver, using its CSV copy if the Parquet cannot be read."""
    silver, _ = lake.silver.read_with_fallback(spark, SILVER, optional=LINEAGE)
    return write_gold(silver, lake)


def build_lake(
    spark: SparkSession,
    lake: Lake,
    catalog: DataFrame,
    archives: str | None = None,
    bronze: str | None = None,
) -> DataFrame:
    """Build bronze, silver and gold, and return the size of each layer.

    Extracts ``archives`` if that path exists. Otherwise reads existing bronze files from
    ``bronze``, which defaults to the lake's own. Raises ``FileNotFoundError`` if neither exists.
    If the lake has live tables, their history is replaced with the new silver.
    """
    with lake.writing(spark):
        files = _load_bronze_files(spark, lake, catalog, archives, bronze)
        silver = write_silver(files, catalog, lake)
        gold = write_gold(silver, lake)
        sync_live_if_initialized(spark, lake)

    layers = {
        "bronze": files.filter(station_files.has_csv_suffix()),
        "silver": silver,
        "gold": gold,
    }
    counts = {name: layer.count() for name, layer in layers.items()}
    logger.info(
        "Built %s: %d bronze files, %d silver and %d gold rows",
        lake.root,
        *counts.values(),
    )
    return create_small_df(
        spark, counts.items(), build_schema(layer=TEXT, item_count=LONG)
    )


def build_gated_lake(
    spark: SparkSession,
    lake: Lake,
    catalog: DataFrame,
    archives: str | None = None,
    bronze: str | None = None,
    max_missing_percent: int = quality.MAX_MISSING_PERCENT,
) -> DataFrame:
    """Build the lake like :func:`build_lake`, excluding stations with too many missing values.

    They are dropped from silver and gold, where a broken rain gauge would look like dry weather.
    Bronze keeps all files. Returns one row per station with the quality gate's counts and result,
    and the number of rows written to silver and gold.
    """
    with lake.writing(spark):
        files = _load_bronze_files(spark, lake, catalog, archives, bronze)
        with cleaned_files(files, catalog, **quality.cell_counts()) as cleaned:
            _write_rejected_files(cleaned, lake)
            gate_results = materialize(
                quality.quality_gate_from_daily(cleaned.days, max_missing_percent)
            )
            rejected = gate_results.filter(~col("kept"))
            lake.list_rejected("stations", rejected.drop("kept"))
            valid_days = cleaned.silver.join(
                broadcast_if_small(rejected), "station_id", "left_anti"
            )
            silver = _store_silver(
                valid_days.select(cleaned.silver.columns), cleaned, lake
            )
        gold = write_gold(silver, lake)
        sync_live_if_initialized(spark, lake)

    silver_counts = silver.groupBy("station_id").agg(count("*").alias("silver_rows"))
    gold_counts = gold.groupBy("station_id").agg(
        count("*").alias("gold_rows"), F.sum(LABEL).alias("rain_rows")
    )
    report = gate_results.join(silver_counts, "station_id", "left").join(
        gold_counts, "station_id", "left"
    )
    return report.fillna(0, ["silver_rows", "gold_rows", "rain_rows"])


def _load_bronze_files(
    spark: SparkSession,
    lake: Lake,
    catalog: DataFrame,
    archives: str | None,
    bronze: str | None,
) -> DataFrame:
    if archives and exists(spark, archives):
        return ingest_archives(archives, catalog, lake)
    return read_files(spark, bronze) if bronze else read_bronze(spark, lake.bronze)


def write_silver_by_source(
    feed: DataFrame, responses: DataFrame, catalog: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite the daily table aggregated from both hourly sources and return it."""
    daily = silver_by_source(feed, weather_api.station_hours(responses), catalog)
    return lake.silver_by_source.write_parquet(daily)


def write_gated_gold(feed: DataFrame, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite gold directly from the hourly feed, excluding stations that fail the quality gate."""
    with cached(quality.aggregate_daily_with_cell_counts(feed)) as daily:
        rejected = quality.quality_gate_from_daily(daily).filter(~col("kept"))
        lake.list_rejected("stations", rejected.drop("kept"))
        valid_days = daily.filter(col("date").isNotNull()).join(
            rejected, "station_id", "left_anti"
        )
        return write_gold(
            with_station_attributes(valid_days, catalog).select(SILVER.names), lake
        )
