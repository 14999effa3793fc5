"""Silver to gold: the next-day rain label and the features that predict it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    trunc,
    when,
    zeroifnull,
)

from garoa.functions.weather import WET_DAY_MM, is_dry, is_wet, seasonal_encoding
from garoa.operators.relational import broadcast_if_small, join_with_prefilter
from garoa.operators.series import (
    LONG_SERIES_ROWS,
    Series,
    station_date_window,
    consecutive_run_id,
    derive_series_columns,
    derive_unique_series_columns,
)
from garoa.session import materialize

SHORT_WINDOW, LONG_WINDOW = 3, 7


def gold_columns(series: Series, wet_mm: float = WET_DAY_MM) -> dict[str, Column]:
    """Return expressions for the thirteen columns that gold adds to silver, in schema order.

    The label is 0 rather than null when next-day precipitation is unknown, because a station's
    latest row is the input to its forecast and must stay in the table.
    """
    precip = col("precip_mm")
    wet_predicate = partial(is_wet, wet_mm=wet_mm)
    precip_tomorrow = series.lead(precip)
    season_sin, season_cos = seasonal_encoding(col("date"))
    return {
        "precip_tomorrow": precip_tomorrow,
        "rain_tomorrow": wet_predicate(precip_tomorrow).cast("int"),
        "precip_lag_1d": series.lag(precip, 1),
        "precip_lag_2d": series.lag(precip, 2),
        "precip_sum_3d": series.rolling_sum(precip, SHORT_WINDOW),
        "precip_sum_7d": series.rolling_sum(precip, LONG_WINDOW),
        "rain_days_7d": series.rolling_count(precip, wet_predicate, LONG_WINDOW).cast(
            "double"
        ),
        "pressure_change_24h": series.difference(col("pressure_avg")),
        "dry_days": series.streak.cast("double"),
        "temp_avg_3d": series.rolling_mean(col("temp_avg"), SHORT_WINDOW),
        "humidity_avg_3d": series.rolling_mean(col("humidity_avg"), SHORT_WINDOW),
        "day_of_year_sin": season_sin,
        "day_of_year_cos": season_cos,
    }


def is_complete() -> Column:
    """Check that a row has a full week of rain values (hence both lags) and a pressure change."""
    return col("precip_sum_7d").isNotNull() & col("pressure_change_24h").isNotNull()


def add_features(
    silver: DataFrame,
    tie_break: Sequence[str] = (),
    *,
    wet_mm: float = WET_DAY_MM,
    long_series_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Add the gold columns to every silver row, keeping incomplete rows.

    ``tie_break`` names the columns that order rows with the same station and date. Leave it empty
    only when station-days are unique.
    """
    is_dry_day = is_dry(col("precip_mm"), wet_mm)
    derive_columns = partial(gold_columns, wet_mm=wet_mm)
    return derive_series_columns(
        silver, derive_columns, is_dry_day, tie_break, long_series_rows
    )


def build_gold(
    silver: DataFrame,
    tie_break: Sequence[str] = (),
    *,
    wet_mm: float = WET_DAY_MM,
    long_series_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Return the complete rows of :func:`add_features`. Windows are row-based and span date gaps."""
    features_df = add_features(
        silver, tie_break, wet_mm=wet_mm, long_series_rows=long_series_rows
    )
    return features_df.filter(is_complete())


def drop_unlabelled(gold: DataFrame) -> DataFrame:
    """Drop rows whose label is a placeholder 0 because next-day precipitation is unknown."""
    return gold.filter(col("precip_tomorrow").isNotNull())


def build_calendar_gold(
    daily_df: DataFrame, *, wet_mm: float = WET_DAY_MM
) -> DataFrame:
    """Build gold from unique station-days, with no window spanning a missing date.

    Each run of consecutive dates is treated as a separate series. This is equivalent to filling
    the gaps with null rows, without having to generate them.
    """
    runs_df = daily_df.withColumn("_run", consecutive_run_id())
    is_dry_day = is_dry(col("precip_mm"), wet_mm)
    derive_columns = partial(gold_columns, wet_mm=wet_mm)
    features_df = derive_unique_series_columns(
        runs_df, derive_columns, is_dry_day, keys=["station_id", "_run"]
    )
    return drop_unlabelled(features_df.filter(is_complete())).drop("_run")


def station_months(daily_df: DataFrame) -> DataFrame:
    """Compute ``days`` and ``any_break`` per station and month, keyed by the month's first date.

    A break is a non-dry day, which resets the dry streak. This small summary table is used to
    determine how far a change can propagate.
    """
    return daily_df.groupBy("station_id", trunc("date", "month").alias("date")).agg(
        count("*").alias("days"), bool_or(~is_dry(col("precip_mm"))).alias("any_break")
    )


def find_affected_months(months_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the station-months needed to recompute gold after some station-days changed.

    A change propagates in both directions until the whole months in between contain a full rolling
    window and a dry-streak break. Each change has its own range, so unaffected months between two
    changes are skipped. Consecutive months form a run, identified by its ``first_change``.
    ``final`` flags a station's last non-empty month. ``months_df`` is the :func:`station_months`
    summary of silver after the changes are applied.
    """
    date = col("date")
    day_count = col("days")
    first_change = col("first_change")
    changed_months_df = changed_df.groupBy(
        "station_id", trunc(date, "month").alias("date")
    ).agg(F.min(date).alias("first_change"))
    changed_stations_df = broadcast_if_small(changed_df.select("station_id").distinct())
    # A month whose rows were all deleted appears only in changed_months_df.
    months_df = (
        months_df.join(changed_stations_df, "station_id", "left_semi")
        .unionByName(changed_months_df, allowMissingColumns=True)
        .repartition("station_id")
        .groupBy("station_id", date)
        .agg(
            zeroifnull(F.sum(day_count)).alias("days"),
            count_if("any_break").alias("breaks"),
            F.min(first_change).alias("first_change"),
        )
    )

    def is_affected(window: WindowSpec) -> Column:
        """Check whether a change at or before this month in ``window`` order propagates to it."""

        def sum_since_change(col_name: str) -> Column:
            running_total = F.sum(col_name).over(window)
            return (
                running_total
                - col(col_name)
                - F.max(when(first_change.isNotNull(), running_total)).over(window)
            )

        return (
            (sum_since_change("days") < LONG_WINDOW) | (sum_since_change("breaks") <= 0)
        ).eqNullSafe(True)

    desc_window = Window.partitionBy("station_id").orderBy(date.desc())
    is_last_month = (day_count > 0) & (F.sum(day_count).over(desc_window) == day_count)
    return (
        months_df.withColumns(
            {
                "far": ~is_affected(station_date_window()) & ~is_affected(desc_window),
                "final": is_last_month,
            }
        )
        .withColumn("run", count_if("far").over(station_date_window()))
        .withColumn(
            "first_change",
            F.min(first_change).over(Window.partitionBy("station_id", "run")),
        )
        .filter(~col("far") & (day_count > 0))
        .select("station_id", date.alias("month"), day_count, first_change, "final")
    )


def revised_features(
    read_silver_months: Callable[[DataFrame], DataFrame],
    months_df: DataFrame,
    changed_df: DataFrame,
) -> DataFrame:
    """Recompute the :func:`add_features` rows that inserted, updated or deleted days can affect.

    For each run from :func:`find_affected_months`, these are the row before the first change, whose
    label depends on the next row, and all later rows. ``read_silver_months`` receives a station and
    date for each required month and must return at least those months' silver rows, so a new
    station does not require reading older months.
    """
    affected_months_df = materialize(
        find_affected_months(months_df, changed_df).drop("days")
    )
    silver = read_silver_months(
        affected_months_df.selectExpr("station_id", "month AS date")
    )
    run_keys = ["station_id", "first_change"]
    next_date = lead("date").over(Window.partitionBy(run_keys).orderBy("date"))
    silver = silver.withColumn("month", trunc("date", "month"))
    silver = join_with_prefilter(silver, affected_months_df, ["station_id", "month"])
    silver = silver.withColumn(
        "affected", coalesce(next_date >= col("first_change"), "final")
    )
    features_df = derive_unique_series_columns(
        silver, gold_columns, is_dry(col("precip_mm")), keys=run_keys
    )
    return features_df.filter("affected").drop(
        "affected", "first_change", "month", "final"
    )
