"""Sorting, ranking and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from garoa.schemas import INT, LONG, STATION_DAY_KEY, build_schema
from garoa.session import materialize, create_small_df

Order = Sequence[Column | str]


def repartition_and_sort_series(days: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition rows for a bucketed write, sorting each bucket by station and date.

    Sorted files compress well and allow data skipping by station. Each task writes only a few
    buckets, and a bucket skewed by a very large station is split across tasks.
    """
    bucket = pmod(F.hash("station_id"), lit(num_buckets))
    rebalanced = (
        days.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
    )
    return rebalanced.sortWithinPartitions(bucket, *STATION_DAY_KEY)


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number without shuffling all rows into a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. Range boundaries are sampled, so the sorted rows are
    checkpointed to ensure that offsets are computed from and applied to the same partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds both the collect and the broadcast.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_small_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ],
        build_schema(_range=INT, _shift=LONG),
    )
    position = col("_slot") + col("_shift")
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, position.alias(output_col)
    )


def rank_report(report: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position`` to a small report, such as one with a row per column, feature or model."""
    return report.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with ``position`` as the first column."""
    return rank_report(df.orderBy(*order_by).limit(limit), order_by).select(
        "position", *df.columns
    )
