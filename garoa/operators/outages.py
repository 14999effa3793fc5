"""Detect sensor outages, such as a failed rain gauge that the daily table shows as dry days."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from garoa.operators.readings import with_date
from garoa.operators.relational import lookup_join
from garoa.operators.series import station_date_window
from garoa.schemas import HOURLY_MEASURES, HOURS_PER_DAY, STATION_DAY_KEY
from garoa.session import materialize

_OUTAGE_KEYS = ["station_id", "measure", "start_ts"]


def find_sensor_outages(
    readings: DataFrame,
    hours: int = HOURS_PER_DAY,
    measures: Sequence[str] = HOURLY_MEASURES,
) -> DataFrame:
    """Find intervals longer than ``hours`` in which a station reported no value for a ``measure``.

    ``readings`` must have one row per station and timestamp. An interval starts at a non-null value
    or the station's first reading, and ends at the next non-null value or its last reading. It is
    ``ongoing`` if that last reading is also null. ``blank_readings`` counts the readings strictly
    inside the interval, and is zero if the station sent nothing.

    An outage always crosses a day boundary, so readings are first aggregated to each day's first
    and last non-null timestamps. Windows then process only one row per station-day.
    """
    if hours < HOURS_PER_DAY:
        raise ValueError(
            "an outage must be longer than a day, or every night would be one"
        )
    ts = col("ts")
    not_null_flags = (isnotnull(name).alias(name) for name in measures)
    readings = materialize(
        with_date(readings).select(*STATION_DAY_KEY, ts, *not_null_flags)
    )

    def build_time_bounds(name: str, timestamp: Column) -> Column:
        return struct(
            F.min(timestamp).alias("first"), F.max(timestamp).alias("last")
        ).alias(name)

    days = readings.groupBy(*STATION_DAY_KEY).agg(
        count("*").alias("readings"),
        build_time_bounds("sent", ts),
        *(build_time_bounds(name, when(col(name), ts)) for name in measures),
    )
    days = days.withColumns(
        {
            "so_far": F.sum("readings").over(station_date_window()),
            "opens": when(
                lag("date").over(station_date_window()).isNull(), col("sent.first")
            ),
            "closes": when(
                lead("date").over(station_date_window()).isNull(), col("sent.last")
            ),
        }
    )
    intervals = days.select(
        "station_id", array(*map(_cross_day_interval, measures)).alias("spans")
    )
    start, end = col("start_ts"), col("end_ts")
    outages = materialize(
        intervals.select("station_id", inline("spans")).filter(
            end > start + timedelta(hours=hours)
        )
    )

    boundary_dates = explode(array(start, end).cast("array<date>")).alias("date")
    boundary_counts = (
        lookup_join(
            readings,
            outages.select(*_OUTAGE_KEYS, end, boundary_dates),
            STATION_DAY_KEY,
        )
        .filter((ts > start) & (ts < end))
        .groupBy(_OUTAGE_KEYS)
        .count()
    )
    blank_count = (col("in_days_between") + zeroifnull("count")).alias("blank_readings")
    return outages.join(boundary_counts, _OUTAGE_KEYS, "left").select(
        *_OUTAGE_KEYS, end, blank_count, "ongoing"
    )


def _cross_day_interval(measure: str) -> Column:
    """Build the interval from a measure's last endpoint on an earlier day to its first on this day.

    An endpoint is the timestamp of a non-null value or of the station's first or last reading.
    """
    preceding = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    bounds = col(measure)
    last_endpoint = greatest(bounds["last"], "opens", "closes")
    count_through_start_day = F.max(
        when(last_endpoint.isNotNull(), col("so_far"))
    ).over(preceding)
    return struct(
        lit(measure).alias("measure"),
        F.max(last_endpoint).over(preceding).alias("start_ts"),
        least(bounds["first"], "opens", "closes").alias("end_ts"),
        (col("so_far") - col("readings") - count_through_start_day).alias(
            "in_days_between"
        ),
        bounds["first"].isNull().alias("ongoing"),
    )
