"""Lags, rolling windows and streaks over per-station time series of any length.

A series normally fits in one task, so all derived columns share one shuffle and one sort. Repeated
loads can make a series arbitrarily long, so long series are split into blocks. Each block overlaps
its neighbours by the rows its windows need, and carries over the start of the current streak from
the preceding blocks. Both paths produce the same results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from garoa.operators.ordering import with_global_row_number
from garoa.operators.relational import broadcast_if_small

# A series with more rows than this (about 137 years of daily data) is split into blocks.
LONG_SERIES_ROWS = 50_000

_MAX_LISTED_STATIONS = 1_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Series:
    """Window expressions over one station's rows. Offsets and sizes count rows, not days."""

    window: WindowSpec
    position: Column
    """The 1-based row number within the series."""
    streak: Column
    """The number of consecutive rows, ending at the current row, that meet the streak condition."""
    offsets: set[int] = field(default_factory=lambda: {0})
    """The lag offsets requested so far (negative for leads), which determine the block overlap."""

    def lag(self, value: Column, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier, or null at the start of the series."""
        self.offsets.add(offset)
        return F.lag(value, offset).over(self.window)

    def lead(self, value: Column, offset: int = 1) -> Column:
        """Return the value ``offset`` rows later, or null at the end of the series."""
        return self.lag(value, -offset)

    def difference(self, value: Column) -> Column:
        """Return the current value minus the previous row's value."""
        return value - self.lag(value)

    def rolling_sum(self, value: Column, window_size: int) -> Column:
        """Sum the last ``window_size`` rows; null if the window is incomplete or has a null."""
        return sum((self.lag(value, offset) for offset in range(1, window_size)), value)

    def rolling_mean(self, value: Column, window_size: int) -> Column:
        """Average the last ``window_size`` rows; null if the window is incomplete or has a null."""
        return self.rolling_sum(value, window_size) / window_size

    def rolling_count(
        self, value: Column, predicate: Callable[[Column], Column], window_size: int
    ) -> Column:
        """Count ``predicate`` matches in the trailing window; null if the window is incomplete."""
        values = [value, *(self.lag(value, offset) for offset in range(1, window_size))]
        return when(
            self.position >= window_size, sum(predicate(v).cast("int") for v in values)
        )


Derivation = Callable[[Series], dict[str, Column]]


def station_date_window() -> WindowSpec:
    """Return a per-station window ordered by date, for tables with unique station-day keys."""
    return Window.partitionBy("station_id").orderBy("date")


def consecutive_run_id() -> Column:
    """Return a gaps-and-islands ID for a station's consecutive dates, which must be unique."""
    return unix_date("date") - row_number().over(station_date_window())


def derive_unique_series_columns(
    days: DataFrame,
    derive: Derivation,
    streak_condition: Column,
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Add the columns from ``derive`` to series with unique dates, which always fit in one task."""
    return _derive_per_series(days, derive, streak_condition, keys, ["date"])


def derive_series_columns(
    days: DataFrame,
    derive: Derivation,
    streak_condition: Column,
    tie_break: Sequence[str],
    long_series_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Add the columns from ``derive`` to each station's rows, ordered by date and ``tie_break``.

    An empty ``tie_break`` means dates are unique per station. Otherwise, a count by ``station_id``
    runs first to find the series that are too long for one task.
    """
    if not tie_break:
        return derive_unique_series_columns(days, derive, streak_condition)
    order_by = ["date", *tie_break]
    sizes_df = (
        days.groupBy("station_id").count().filter(col("count") > long_series_rows)
    )
    long_series_sizes = dict(
        sizes_df.orderBy(desc("count")).take(_MAX_LISTED_STATIONS + 1)
    )
    if not long_series_sizes:
        return _derive_per_series(
            days, derive, streak_condition, ["station_id"], order_by
        )

    if len(long_series_sizes) > _MAX_LISTED_STATIONS or None in long_series_sizes:
        return _derive_in_blocks(days, derive, streak_condition, order_by, days.count())
    is_long = col("station_id").isNotNull() & col("station_id").isin(
        list(long_series_sizes)
    )
    short_df = _derive_per_series(
        days.filter(~is_long), derive, streak_condition, ["station_id"], order_by
    )
    long_row_count = sum(long_series_sizes.values())
    long_df = _derive_in_blocks(
        days.filter(is_long), derive, streak_condition, order_by, long_row_count
    )
    return short_df.unionByName(long_df)


def _derive_per_series(
    days: DataFrame,
    derive: Derivation,
    streak_condition: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    index = col("_index")
    series = Series(
        window, index, _streak_length(window, index, streak_condition, lit(0))
    )
    numbered = days.withColumn("_index", row_number().over(window).cast("long"))
    return numbered.withColumns(derive(series)).drop("_index")


def _derive_in_blocks(
    days: DataFrame,
    derive: Derivation,
    streak_condition: Column,
    order_by: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Assign global row numbers across all series and evaluate windows over fixed-size blocks."""
    numbered = with_global_row_number(days, ["station_id", *order_by], "_index")
    index = col("_index")
    # One window spans a block's rows and another a series' blocks; the square root keeps both small.
    block_size = math.isqrt(row_count)

    def get_block_id(offset: int) -> Column:
        return floor((index + offset) / block_size)

    window = Window.partitionBy("station_id", "_block").orderBy(index)
    streak = _streak_length(
        window, index, streak_condition, coalesce("_earlier_break", "_origin")
    )
    series = Series(window, index - col("_origin"), streak)
    columns = derive(series)

    # Replicate each row to every neighbouring block whose windows need it.
    target_blocks = sequence(
        get_block_id(min(series.offsets)), get_block_id(max(series.offsets))
    )
    carryover = _compute_block_carryover(
        numbered.withColumn("_home", get_block_id(0)), streak_condition
    )
    join_condition = [
        equal_null("station_id", "_station"),
        col("_block") == col("_home"),
    ]
    # Set the partition count explicitly, or AQE would coalesce the blocks into a few tasks.
    num_partitions = max(
        days.sparkSession.sparkContext.defaultParallelism,
        row_count // _MAX_ROWS_PER_TASK,
    )
    return (
        numbered.withColumn("_block", explode(target_blocks))
        .join(broadcast_if_small(carryover), join_condition)
        .repartition(num_partitions, "station_id", "_block")
        .withColumns(columns)
        .filter(col("_block") == get_block_id(0))
        .drop("_index", "_block", *carryover.columns)
    )


def _compute_block_carryover(
    numbered: DataFrame, streak_condition: Column
) -> DataFrame:
    """Compute the series' row offset and the last preceding streak break per station and block."""
    index = col("_index")
    cumulative_window = Window.partitionBy("station_id").orderBy("_home")
    preceding = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.groupBy("station_id", "_home")
        .agg(
            F.min(index).alias("first"),
            F.max(when(~streak_condition, index)).alias("last_break"),
        )
        .select(
            col("station_id").alias("_station"),
            "_home",
            (F.min("first").over(cumulative_window) - 1).alias("_origin"),
            F.max("last_break").over(preceding).alias("_earlier_break"),
        )
    )


def _streak_length(
    window: WindowSpec, index: Column, condition: Column, previous_break: Column
) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return index - coalesce(
        F.max(when(~condition, index)).over(cumulative_window), previous_break
    )
