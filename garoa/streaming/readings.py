"""Streaming jobs that consume the hourly feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from garoa.operators.daily import (
    TOTALS_SCHEMA,
    merge_totals_exprs,
    daily_measure_exprs,
    aggregate_daily_totals,
)
from garoa.operators.quality import station_status
from garoa.operators.readings import with_date
from garoa.plans.lake import Lake
from garoa.plans.live import get_or_build_live_gold, live_table, upsert_readings
from garoa.plans.refresh import fold_hours
from garoa.schemas import (
    BOOLEAN,
    DAILY_MEASURES,
    DATE,
    LONG,
    READINGS,
    STATION_DAY_KEY,
    TEXT,
    TIME,
    double_schema,
    build_schema,
)
from garoa.sources.keyed_table import BY_MONTH, BY_STATION_HASH, KeyedTable
from garoa.streaming.runner import FileStreamSource

_DAILY_ROLLUP = build_schema(
    build_schema(station_id=TEXT, date=DATE),
    double_schema(*DAILY_MEASURES),
    TOTALS_SCHEMA,
    last_batch=LONG,
)
_STATUS = build_schema(
    build_schema(station_id=TEXT, cell_count=LONG, missing_cells=LONG, kept=BOOLEAN),
    build_schema(last_ts=TIME, last_rain_ts=TIME),
)


def running_days(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the rollup table of measures, running totals and last batch ID per station-day."""
    return live_table(
        spark, lake, "running_days", _DAILY_ROLLUP, STATION_DAY_KEY, BY_MONTH
    )


def status_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of running missing-data counts and latest report times per station."""
    return live_table(
        spark, lake, "station_status", _STATUS, ["station_id"], BY_STATION_HASH
    )


def start_reading_upserts(
    spark: SparkSession, feed: FileStreamSource, lake: Lake
) -> StreamingQuery:
    """Maintain ``live_readings``. An old version that arrives late never replaces a newer one."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with lake.writing(spark):
            upsert_readings(batch, lake)

    return feed.start(
        feed.rows(spark, READINGS), upsert_batch, lake.checkpoint("hourly_readings")
    )


def update_daily_rollup(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's readings to the stored daily totals, skipping days that already include it."""

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unapplied = table.without(
            updates, existing.filter(col("last_batch") == batch_id)
        )
        return (
            existing.drop(*DAILY_MEASURES)
            .unionByName(unapplied.withColumn("last_batch", lit(batch_id).cast(LONG)))
            .groupBy(*STATION_DAY_KEY)
            .agg(*merge_totals_exprs(), F.max("last_batch").alias("last_batch"))
            .withColumns(daily_measure_exprs())
        )

    table.merge(aggregate_daily_totals(with_date(batch)), merge_totals)


def start_daily_rollup(
    spark: SparkSession, feed: FileStreamSource, lake: Lake
) -> StreamingQuery:
    """Maintain :func:`running_days`, counting every delivered row exactly once.

    Late data can arrive for any day, so a streaming aggregation could never evict its state.
    Storing the totals in the table instead keeps the executors stateless.
    """
    table = running_days(spark, lake)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with lake.writing(spark, "running_days"):
            update_daily_rollup(table, batch, batch_id)

    return feed.start(
        feed.rows(spark, READINGS), merge_batch, lake.checkpoint("running_days")
    )


def start_station_status(
    spark: SparkSession, feed: FileStreamSource, lake: Lake
) -> StreamingQuery:
    """Maintain :func:`status_table` from a streaming aggregate with one state row per station."""
    table = status_table(spark, lake)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        with lake.writing(spark, "station_status"):
            table.upsert(updates)

    status = station_status(feed.rows(spark, READINGS))
    return feed.start(
        status, upsert_batch, lake.checkpoint("station_status"), output_mode="update"
    )


def start_lake_refresh(
    feed: FileStreamSource,
    catalog: DataFrame,
    lake: Lake,
    *,
    known_altitudes: bool = False
) -> StreamingQuery:
    """Merge each micro-batch into live silver and gold so that they match a full batch run."""
    spark = catalog.sparkSession
    get_or_build_live_gold(spark, lake)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        fold_hours(catalog, lake, batch, known_altitudes=known_altitudes)

    return feed.start(
        feed.rows(spark, READINGS), merge_batch, lake.checkpoint("lake_refresh")
    )
