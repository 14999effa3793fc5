"""Hourly-to-daily aggregation.

The roll-up has two stages. :func:`aggregate_daily_totals` reduces hourly rows to partial aggregates
(sums, counts, min and max) that can be merged later; :func:`daily_measure_exprs` derives the eight
published measures from them. Batch and streaming jobs share both, so their results match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from garoa.functions.numeric import (
    combine_fixed_point,
    round_half_even,
    split_fixed_point,
)
from garoa.operators.readings import (
    get_latest_readings,
    replace_sentinels_with_null,
    tag_source,
    filter_unreported_hours,
    with_date,
)
from garoa.operators.relational import last_per_key
from garoa.operators.stations import with_station_attributes
from garoa.schemas import DOUBLE, LONG, SILVER, STATION_DAY_KEY, build_schema

_SUMMED_MEASURES = ("precip", "radiation", "temp", "humidity", "pressure", "wind")
_SUM_PARTS = {"units": DOUBLE, "leftover": DOUBLE, "count": LONG}
_ADDITIVE_FIELDS = {
    f"{name}_{part}": dtype
    for name in _SUMMED_MEASURES
    for part, dtype in _SUM_PARTS.items()
}
_KJ_PER_MJ = 1000.0

TOTALS_SCHEMA = build_schema(
    **_ADDITIVE_FIELDS, lowest_temp=DOUBLE, highest_temp=DOUBLE
)


def aggregate_daily_totals(
    hours: DataFrame, keys: Sequence[str] = STATION_DAY_KEY, **extra_aggs: Column
) -> DataFrame:
    """Compute the ``TOTALS_SCHEMA`` columns per key, skipping missing values, plus ``extra_aggs``."""
    agg_exprs = {
        **extra_aggs,
        "lowest_temp": F.min("temp_lo"),
        "highest_temp": F.max("temp_hi"),
    }
    for name in _SUMMED_MEASURES:
        units, remainder = split_fixed_point(col(name))
        agg_exprs[f"{name}_units"] = F.sum(units)
        agg_exprs[f"{name}_leftover"] = F.sum(remainder)
        agg_exprs[f"{name}_count"] = count(name)
    aliased_exprs = [expr.alias(name) for name, expr in agg_exprs.items()]
    return replace_sentinels_with_null(hours).groupBy(*keys).agg(*aliased_exprs)


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that merge multiple ``TOTALS_SCHEMA`` rows into one."""
    return [
        *(F.sum(name).alias(name) for name in _ADDITIVE_FIELDS),
        F.min("lowest_temp").alias("lowest_temp"),
        F.max("highest_temp").alias("highest_temp"),
    ]


def daily_measure_exprs(*, empty_sum_as_null: bool = False) -> dict[str, Column]:
    """Return expressions that derive the eight daily measures from a ``TOTALS_SCHEMA`` row.

    On a day with no values, precipitation and solar radiation default to 0, so a failed gauge looks
    like a dry day; ``empty_sum_as_null`` gives null instead. Other measures are null either way.
    """

    def nullable_sum_expr(name: str) -> Column:
        return combine_fixed_point(col(f"{name}_units"), col(f"{name}_leftover"))

    def sum_expr(name: str) -> Column:
        return (
            nullable_sum_expr(name)
            if empty_sum_as_null
            else coalesce(nullable_sum_expr(name), lit(0.0))
        )

    def mean_expr(name: str) -> Column:
        return try_divide(nullable_sum_expr(name), col(f"{name}_count"))

    return {
        "precip_mm": sum_expr("precip"),
        "temp_min": col("lowest_temp"),
        "temp_max": col("highest_temp"),
        "temp_avg": mean_expr("temp"),
        "humidity_avg": mean_expr("humidity"),
        "pressure_avg": mean_expr("pressure"),
        "wind_speed": mean_expr("wind"),
        "solar_radiation": round_half_even(sum_expr("radiation") / _KJ_PER_MJ, 2),
    }


def aggregate_hourly_to_daily(
    hours: DataFrame,
    keys: Sequence[str] = STATION_DAY_KEY,
    *,
    empty_sum_as_null: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per key with ``extra_aggs`` followed by the eight daily measures.

    Input rows are not deduplicated, and a single hourly row is enough to produce a daily row.
    """
    measure_exprs = daily_measure_exprs(empty_sum_as_null=empty_sum_as_null)
    return (
        aggregate_daily_totals(hours, keys, **extra_aggs)
        .withColumns(measure_exprs)
        .drop(*TOTALS_SCHEMA.names)
    )


def build_daily_silver(
    hours: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build silver from timestamped hourly rows, using ``by`` as additional grouping columns."""
    daily_df = aggregate_hourly_to_daily(with_date(hours), [*by, *STATION_DAY_KEY])
    return with_station_attributes(daily_df, catalog).select(*by, *SILVER.names)


def deduplicate_station_days(
    silver: DataFrame, tie_break: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row, ordered by ``tie_break``, for each station-day and ``by`` group."""
    return last_per_key(silver, [*by, *STATION_DAY_KEY], tie_break)


def silver_by_source(
    feed: DataFrame, api_hours: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build silver rows from the station feed and the weather API, aggregated per source."""
    hourly_df = tag_source(get_latest_readings(feed), "station").unionByName(
        tag_source(api_hours, "api")
    )
    return build_daily_silver(hourly_df, catalog, by=["source"])


def build_gap_filled_daily(feed: DataFrame, api_hours: DataFrame) -> DataFrame:
    """Compute daily measures from the station feed, filling unreported hours with API data."""
    return aggregate_with_api_fallback(
        get_latest_readings(feed), api_hours, reported=feed
    )


def aggregate_with_api_fallback(
    readings: DataFrame, api_hours: DataFrame, reported: DataFrame | None = None
) -> DataFrame:
    """Like :func:`build_gap_filled_daily`, but for readings that are already deduplicated.

    ``reported`` is an optional, cheaper source of the readings' stations and timestamps.
    """
    fallback_df = filter_unreported_hours(
        api_hours, readings if reported is None else reported
    )
    hourly_df = tag_source(readings, "station").unionByName(
        tag_source(fallback_df, "api")
    )
    return aggregate_hourly_to_daily(
        with_date(hourly_df),
        station_rows=count_if(col("source") == "station"),
        api_rows=count_if(col("source") == "api"),
    )
