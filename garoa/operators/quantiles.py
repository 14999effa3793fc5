"""Exact quantiles for a small number of arbitrarily large groups.

Spark's ``percentile`` collects a group's distinct values in one task. This module uses iterative
histogram refinement instead: the range containing a target rank is split into a few thousand bins,
and the bin containing the rank becomes the next range, until a single value remains. Only counts
are shuffled, and each scan narrows the range by a factor of thousands, so a few scans are enough.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, width_bucket
from pyspark.sql.types import ArrayType

from garoa.schemas import DOUBLE, INT, LONG, build_schema
from garoa.session import create_small_df

CELLS = 4096


class _Range(NamedTuple):
    """A range ``[low, high]`` containing the 0-based ``ranks``; ``below`` counts smaller values."""

    group: int
    low: float
    high: float
    below: int
    ranks: list[int]


_RANGES_SCHEMA = build_schema(
    group=INT, low=DOUBLE, high=DOUBLE, below=LONG, ranks=ArrayType(LONG), range=INT
)


def extent() -> list[Column]:
    """Return the count, min and max of ``value`` that :func:`exact_quantiles` needs per group."""
    value = col("value")
    return [
        count(value).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def exact_quantiles(
    values: DataFrame | Callable[[set[int]], DataFrame],
    extents: Iterable[Row],
    probabilities: Sequence[float],
    cells: int = CELLS,
) -> dict[int, list[float]]:
    """Compute each group's quantiles, interpolating linearly between adjacent values.

    ``values`` has an integer ``group`` and a finite or null ``value``. It is scanned several times,
    so it should be materialized. ``extents`` are its :func:`extent` rows, which callers can collect
    along with their own statistics. Groups with no non-null values are omitted.

    ``values`` may also be a function of the unresolved groups, if that lets it scan less data.
    """
    indexes_by_group, ranges = {}, []
    for row in extents:
        if not row.size:
            continue
        if not math.isfinite((row.high - row.low) * cells):
            raise ValueError(
                f"cannot take quantiles of values from {row.low} to {row.high}"
            )
        indexes = indexes_by_group[row.group] = [
            p * (row.size - 1) for p in probabilities
        ]
        ranks = {*map(math.floor, indexes), *map(math.ceil, indexes)}
        ranges.append(_Range(row.group, row.low, row.high, 0, sorted(ranks)))

    while unresolved := [r for r in ranges if r.low < r.high]:
        scan_df = values({r.group for r in unresolved}) if callable(values) else values
        ranges = [r for r in ranges if r not in unresolved] + _refine_ranges(
            scan_df, unresolved, cells
        )
    value_by_rank = {(r.group, rank): r.low for r in ranges for rank in r.ranks}

    def interpolate(group: int, index: float) -> float:
        lower = value_by_rank[group, math.floor(index)]
        upper = value_by_rank[group, math.ceil(index)]
        return lower + (upper - lower) * (index % 1)

    return {
        group: [interpolate(group, i) for i in indexes]
        for group, indexes in indexes_by_group.items()
    }


def _refine_ranges(
    values: DataFrame, ranges: Sequence[_Range], cells: int
) -> list[_Range]:
    """Narrow ``ranges`` to the histogram bins that contain a target rank, in a single scan."""
    rows = [(*r, range_id) for range_id, r in enumerate(ranges)]
    # At most one range per target rank, which bounds both the broadcast and the collect.
    ranges_df = broadcast(create_small_df(values.sparkSession, rows, _RANGES_SCHEMA))

    cumulative_window = Window.partitionBy("range").orderBy("cell")
    below, size = col("below"), col("size")
    target_bins = (
        values.join(ranges_df, "group")
        .filter(col("value").between(col("low"), col("high")))
        .groupBy("range", width_bucket("value", "low", "high", cells).alias("cell"))
        .agg(*extent())
        .join(ranges_df.drop("low", "high"), "range")
        .withColumn("below", below + F.sum(size).over(cumulative_window) - size)
        .withColumn(
            "ranks",
            F.filter("ranks", lambda rank: rank.between(below, below + size - 1)),
        )
        .filter(F.size("ranks") > 0)
    )
    return [_Range(*row) for row in target_bins.select(*_Range._fields).collect()]
