"""Feature drift detection using the exact Kolmogorov-Smirnov (KS) distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
    when,
)

from garoa.functions.numeric import round_half_even
from garoa.operators.relational import broadcast_if_small
from garoa.session import materialize

# Round values before comparing them so that floating-point error is not reported as drift.
COMPARISON_DECIMALS = 6


def compute_ks_distances(
    train_df: DataFrame, new_df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute value counts and the KS ``distance`` for each ``feature`` and group of ``new_df``.

    The distance is the maximum absolute difference between the empirical CDFs of the training and
    new values, or null if either sample is empty. Nulls are counted, not imputed.

    The CDF difference is a cumulative sum over the distinct values, in integer arithmetic. Values
    are range-partitioned evenly, and each partition is reduced to its total and the max and min of
    its cumulative sum before the partitions are combined.
    """
    value = col("value")
    count = col("count")
    step = col("step")
    train_counts_df = _value_counts(train_df, [], features)
    new_counts_df = _value_counts(new_df, [group_col], features)
    train_counts_df = train_counts_df.filter(value.isNotNull())
    sample_sizes_df = materialize(
        new_counts_df.groupBy(group_col, "feature")
        .agg(
            F.sum(when(value.isNotNull(), count).otherwise(0)).alias("new_values"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("new_missing"),
        )
        .join(
            train_counts_df.groupBy("feature").agg(F.sum(count).alias("train_values")),
            "feature",
            "left",
        )
        .fillna(0, ["train_values"])
        .withColumn("pair", monotonically_increasing_id())
    )

    size_lookup_df = broadcast_if_small(
        sample_sizes_df.withColumnRenamed(group_col, "group")
    )
    decimal_count = count.cast("decimal(18)")
    train_steps_df = train_counts_df.join(size_lookup_df, "feature").withColumn(
        "step", decimal_count * col("new_values")
    )
    matched_df = new_counts_df.join(size_lookup_df, "feature").filter(
        equal_null(group_col, "group") & value.isNotNull()
    )
    new_steps_df = matched_df.withColumn("step", -decimal_count * col("train_values"))
    range_window = Window.partitionBy("pair", "range").orderBy(value)
    range_stats_df = (
        train_steps_df.select("pair", value, step)
        .union(new_steps_df.select("pair", value, step))
        .repartitionByRange("pair", value)
        .withColumn("range", spark_partition_id())
        .withColumn("level", F.sum(step).over(range_window))
        .groupBy("pair", "range")
        .agg(
            F.sum(step).alias("step"),
            F.max("level").alias("peak"),
            F.min("level").alias("dip"),
        )
    )
    range_offset = F.sum(step).over(Window.partitionBy("pair").orderBy("range")) - step
    max_abs_diff = greatest(range_offset + col("peak"), -range_offset - col("dip"))
    max_diffs_df = (
        range_stats_df.withColumn("gap", max_abs_diff)
        .groupBy("pair")
        .agg(F.max("gap").alias("gap"))
    )

    size_product = col("train_values").cast("decimal(18)") * col("new_values")
    distance = try_divide(col("gap").cast("double"), size_product.cast("double")).alias(
        "distance"
    )
    return sample_sizes_df.join(max_diffs_df, "pair", "left").select(
        group_col, "feature", "train_values", "new_values", "new_missing", distance
    )


def _value_counts(
    df: DataFrame, group_cols: list[str], features: Sequence[str]
) -> DataFrame:
    rounded_cols = (
        round_half_even(col(name), COMPARISON_DECIMALS).alias(name) for name in features
    )
    unpivoted_df = df.select(*group_cols, *rounded_cols).unpivot(
        group_cols, list(features), "feature", "value"
    )
    return materialize(unpivoted_df.groupBy(*group_cols, "feature", "value").count())
