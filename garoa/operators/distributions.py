"""Statistics for the exploratory charts: feature distributions by next-day rain label."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    when,
)

from garoa.operators.quantiles import exact_quantiles, extent
from garoa.schemas import INT, LABEL, double_schema, build_schema
from garoa.session import materialize, create_small_df

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Whiskers end at the last value within this many interquartile ranges of the box.
_WHISKER_IQR_MULTIPLIER = 1.5
# A density curve extends this many bandwidths beyond the min and max values.
_CURVE_MARGIN = 3
# Densities below this threshold are reported as 0.
_DENSITY_FLOOR = 1e-12
# Beyond this many bandwidths the kernel is below 1e-31, negligible relative to the density floor.
_KERNEL_CUTOFF = 12
# The rank error of percentile_approx is at most the value count divided by this accuracy.
_SKETCH_ACCURACY = 2_500


def select_scatter_points(
    gold: DataFrame, x: str, y: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return every row that has both coordinates, with its label, without sampling or binning."""
    return gold.select(*keep, x, y, LABEL).dropna(subset=[x, y])


def compute_density_by_label(
    gold: DataFrame, column: str, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of ``column`` per label, using Scott's rule.

    Duplicate values are collapsed and weighted by count. Each contributes only to grid points
    within the kernel cutoff, which covers fewer points as the table grows. Labels with a single
    distinct value are omitted.
    """
    value = col("value")
    weight = col("weight")
    point = col("point")
    sample_size, bandwidth, start, step = map(
        col, ("size", "bandwidth", "start", "step")
    )
    values_df = materialize(gold.select(LABEL, col(column).alias("value")).dropna())

    grids_df = materialize(
        values_df.groupBy(LABEL)
        .agg(
            count("*").alias("size"),
            (stddev_samp(value) * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .filter(col("least") < col("greatest"))
        .withColumn("start", col("least") - bandwidth * _CURVE_MARGIN)
        .withColumn(
            "step",
            (col("greatest") + bandwidth * _CURVE_MARGIN - start) / (num_points - 1),
        )
    )
    x = start + point * step
    kernel_radius = bandwidth * _KERNEL_CUTOFF
    nearby_points = sequence(
        greatest(floor((value - kernel_radius - start) / step), lit(0)).cast("int"),
        least(ceil((value + kernel_radius - start) / step), lit(num_points - 1)).cast(
            "int"
        ),
    )
    scaled_distance = (x - value) / bandwidth
    kernel_sums_df = (
        values_df.groupBy(LABEL, value)
        .agg(count("*").alias("weight"))
        .join(broadcast(grids_df), LABEL)  # Safe to broadcast: one row per label.
        .withColumn("point", explode(nearby_points))
        .groupBy(LABEL, point)
        .agg(F.sum(weight * exp(scaled_distance * scaled_distance / -2)).alias("mass"))
    )
    density = col("mass") / sample_size / (bandwidth * math.sqrt(math.tau))
    return (
        grids_df.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .join(kernel_sums_df, [LABEL, "point"], "left")
        .select(
            LABEL,
            point,
            bandwidth,
            x.alias("x"),
            when(density >= _DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
        )
    )


def compute_box_stats_by_label(gold: DataFrame, column: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of ``column`` per label."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    values_df = materialize(gold.select(LABEL, col(column).alias("value")).dropna())

    group_values_df = values_df.withColumnRenamed(LABEL, "group")
    extents = group_values_df.groupBy("group").agg(*extent()).collect()
    quartiles_by_label = exact_quantiles(
        group_values_df, extents, list(_QUARTILES.values())
    )
    quartiles_df = create_small_df(
        gold.sparkSession,
        [(label, *quartiles) for label, quartiles in quartiles_by_label.items()],
        build_schema(build_schema(**{LABEL: INT}), double_schema(*_QUARTILES)),
    )

    is_inlier = value.between(
        q1 - (q3 - q1) * _WHISKER_IQR_MULTIPLIER,
        q3 + (q3 - q1) * _WHISKER_IQR_MULTIPLIER,
    )
    return (
        values_df.join(
            broadcast(quartiles_df), LABEL
        )  # Safe to broadcast: one row per label.
        .groupBy(LABEL)
        .agg(
            count("*").alias("value_count"),
            *(first(name).alias(name) for name in _QUARTILES),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )


def approx_quartiles(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of ``column`` per group."""
    quartiles = percentile_approx(column, list(_QUARTILES.values()), _SKETCH_ACCURACY)
    return (
        df.dropna(subset=[column])
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.min(column).alias("lowest"),
            *(quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)),
            F.max(column).alias("highest"),
        )
    )


def approx_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count and approximate median in one pass, omitting all-null ones."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            percentile_approx(name, 0.5, _SKETCH_ACCURACY).alias("median"),
        )
        for name in features
    ]
    medians_df = df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    return medians_df.filter(col("value_count") > 0)
