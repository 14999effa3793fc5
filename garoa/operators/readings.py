"""Clean and deduplicate the hourly feed, and fill gaps from a fallback source."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, zeroifnull

from garoa.functions.weather import observed
from garoa.operators.relational import last_per_key
from garoa.schemas import HOURLY_MEASURES, READINGS, STATION_DAY_KEY, STATION_TIME_KEY

# Deduplication keeps the last reading per station and timestamp, ordered by these columns.
READING_VERSION_COLUMNS = ("received_at", "reading_id")


def replace_sentinels_with_null(
    df: DataFrame, columns: Sequence[str] = HOURLY_MEASURES
) -> DataFrame:
    """Replace all missing-value sentinels in ``columns`` with null."""
    return df.withColumns({name: observed(col(name)) for name in columns})


def missing_cells(columns: Sequence[str] = HOURLY_MEASURES) -> Column:
    """Count the missing measures in a row, including both nulls and sentinel values."""
    return sum(observed(col(name)).isNull().cast("int") for name in columns)


def with_date(hourly: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and add ``date``, without any time zone conversion."""
    return hourly.filter(col("ts").isNotNull()).withColumn(
        "date", col("ts").cast("date")
    )


def is_late() -> Column:
    """Return whether a reading arrived more than a day after ``ts``; false if ``ts`` is null."""
    return (col("received_at") > col("ts") + timedelta(days=1)).eqNullSafe(True)


def get_latest_readings(
    feed: DataFrame, by: Sequence[str] = (), tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the latest received row per station, timestamp and ``by``, with sentinels nulled."""
    timestamped = feed.filter(col("ts").isNotNull()).select(
        *by, *READINGS.names, *tie_break
    )
    latest = last_per_key(
        timestamped, [*by, *STATION_TIME_KEY], [*READING_VERSION_COLUMNS, *tie_break]
    )
    return replace_sentinels_with_null(latest.drop(*tie_break))


def tag_source(hourly: DataFrame, source: str) -> DataFrame:
    """Select the station, timestamp and measures, and add a literal ``source`` column."""
    return hourly.select(
        lit(source).alias("source"), *STATION_TIME_KEY, *HOURLY_MEASURES
    )


def _hour_bit() -> Column:
    return expr("shiftleft(1, hour(ts))")


def build_reported_hours_bitmask(hourly: DataFrame) -> DataFrame:
    """Build ``reported``, a 24-bit mask of the hours that have a row, for each station-day."""
    return (
        with_date(hourly)
        .groupBy(*STATION_DAY_KEY)
        .agg(bit_or(_hour_bit()).alias("reported"))
    )


def filter_unreported_hours(fallback: DataFrame, readings: DataFrame) -> DataFrame:
    """Keep the ``fallback`` rows for clock hours in which their station has no reading."""
    return (
        with_date(fallback)
        .join(build_reported_hours_bitmask(readings), list(STATION_DAY_KEY), "left")
        .filter(zeroifnull("reported").bitwiseAND(_hour_bit()) == 0)
        .select(fallback.columns)
    )
