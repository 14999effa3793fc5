"""Time series continuity: missing days and hours, dry spells, and rows dropped from gold."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from garoa.functions.weather import WET_DAY_MM, is_dry
from garoa.operators.features import LONG_WINDOW, gold_columns
from garoa.operators.readings import build_reported_hours_bitmask
from garoa.operators.series import (
    LONG_SERIES_ROWS,
    Series,
    station_date_window,
    derive_series_columns,
)
from garoa.schemas import API_REQUESTS, HOURS_PER_DAY, STATION_DAY_KEY, STATION_TIME_KEY

# Maximum number of days per weather API request.
REQUEST_DAYS = 31


def find_series_gaps(silver: DataFrame) -> DataFrame:
    """Return each range of missing calendar days between a station's observed dates."""
    date, prev_date = col("date"), col("previous")
    return (
        silver.select(*STATION_DAY_KEY)
        .distinct()
        .withColumn("previous", lag(date).over(station_date_window()))
        .select(
            "station_id",
            date_add(prev_date, 1).alias("gap_start"),
            date_sub(date, 1).alias("gap_end"),
            (datediff(date, prev_date) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def get_feed_date_range(
    feed: DataFrame,
) -> tuple[datetime.date | None, datetime.date | None]:
    """Return a feed's first and last date, bounded by arrival time to guard against clock skew."""
    timestamped_df = feed.filter(col("ts").isNotNull())
    bounds = F.min("received_at"), F.max(least("ts", "received_at"))
    return tuple(timestamped_df.agg(*(bound.cast("date") for bound in bounds)).first())


def build_backfill_requests(
    hours: DataFrame,
    catalog: DataFrame,
    start: datetime.date | None,
    end: datetime.date | None,
    request_days: int = REQUEST_DAYS,
) -> DataFrame:
    """Build weather API requests to backfill every catalog station from ``start`` to ``end``.

    ``hours`` holds the existing stations and timestamps from all sources. Each request covers
    consecutive incomplete days, and gaps longer than ``request_days`` are split into multiple
    requests. A station with no data is backfilled for the whole period. If the period is
    undefined, the result is empty.
    """
    period_start = lit(start).cast("date")
    period_end = lit(end).cast("date")
    date = col("date")
    hour_count = col("held")
    start_date = col("start_date")
    reported_df = build_reported_hours_bitmask(hours.select(*STATION_TIME_KEY)).filter(
        date.between(period_start, period_end)
    )
    # Gaps are delimited by complete days, so give every station one just before the period starts.
    boundary_df = catalog.select(
        "station_id", date_sub(period_start, 1), lit(HOURS_PER_DAY)
    )
    coverage_df = reported_df.select(
        *STATION_DAY_KEY, bit_count("reported").alias("held")
    ).union(boundary_df)

    is_complete_day = hour_count == HOURS_PER_DAY
    next_complete_date = lead(date).over(station_date_window())
    gap_end = coalesce(date_sub(next_complete_date, 1), period_end).alias("run_end")
    request_starts = sequence(
        unix_date(date) + 1, unix_date("run_end"), lit(request_days)
    )
    requests_df = (
        coverage_df.filter(is_complete_day)
        .select(*STATION_DAY_KEY, gap_end)
        .filter(date < col("run_end"))
        .withColumn(
            "start_date", explode(transform(request_starts, date_from_unix_date))
        )
        .withColumn(
            "end_date", least("run_end", date_add(start_date, request_days - 1))
        )
    )

    gap_offset = (
        datediff(date, F.max(when(is_complete_day, date)).over(station_date_window()))
        - 1
    )
    partial_coverage_df = (
        coverage_df.withColumn("start_date", date_sub(date, gap_offset % request_days))
        .filter(~is_complete_day)
        .groupBy("station_id", "start_date")
        .agg(F.sum(hour_count).alias("hours_held"))
    )
    requested_hours = (datediff("end_date", start_date) + 1) * HOURS_PER_DAY
    return (
        requests_df.join(partial_coverage_df, ["station_id", "start_date"], "left")
        .join(catalog, "station_id")
        .withColumn("missing_hours", requested_hours - zeroifnull("hours_held"))
        .select(*API_REQUESTS.names, "missing_hours")
    )


def find_dry_spells(
    history_df: DataFrame,
    *,
    wet_mm: float = WET_DAY_MM,
    long_series_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Return each maximal run of dry rows in a silver history and whether it is still ongoing."""

    def derive_spell_columns(series: Series) -> dict[str, Column]:
        return {
            "streak": series.streak,
            "rows_before_spell": series.position - series.streak,
            "is_last": series.lead(col("record_id")).isNull(),
        }

    is_dry_day = is_dry(col("precip_mm"), wet_mm)
    daily_df = history_df.select("record_id", *STATION_DAY_KEY, "precip_mm")
    return (
        derive_series_columns(
            daily_df, derive_spell_columns, is_dry_day, ["record_id"], long_series_rows
        )
        .filter(is_dry_day)
        .groupBy("station_id", "rows_before_spell")
        .agg(
            min_by("record_id", "streak").alias("first_record_id"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("dry_days"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("rows_before_spell")
    )


def audit_dropped_gold_rows(
    silver: DataFrame,
    tie_break: Sequence[str] = (),
    *,
    long_series_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Count each station's silver rows that reach gold, and dropped rows by first failed check."""

    def classify_rows(series: Series) -> dict[str, Column]:
        gold_exprs = gold_columns(series)
        return {
            "fate": when(series.position < LONG_WINDOW, "warmup")
            .when(gold_exprs["precip_sum_7d"].isNull(), "precip_gap")
            .when(gold_exprs["pressure_change_24h"].isNull(), "pressure_gap")
            .otherwise("gold"),
            "unlabelled": gold_exprs["precip_tomorrow"].isNull(),
        }

    status = col("fate")
    daily_df = silver.select(*STATION_DAY_KEY, *tie_break, "precip_mm", "pressure_avg")
    return (
        derive_series_columns(
            daily_df,
            classify_rows,
            is_dry(col("precip_mm")),
            tie_break,
            long_series_rows,
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("silver_rows"),
            *(
                count_if(status == name).alias(f"{name}_rows")
                for name in ("warmup", "precip_gap", "pressure_gap", "gold")
            ),
            count_if((status == "gold") & col("unlabelled")).alias("unlabelled_rows"),
        )
    )
