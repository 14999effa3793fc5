"""Prepare model input from gold: a time-based split and statistics fitted on training rows only."""

import math
from collections.abc import Container, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    var_pop,
    when,
)

from garoa.operators.profiling import period
from garoa.operators.quantiles import exact_quantiles, extent
from garoa.schemas import FEATURES, INT, LABEL, LONG, TEXT, double_schema, build_schema
from garoa.session import create_small_df

# The first day of the holdout period.
HOLDOUT_START = date(2026, 7, 1)


@dataclass(frozen=True)
class FeatureStatistics:
    """Training statistics for one feature. ``mean`` and ``scale`` are computed after imputation."""

    name: str
    position: int
    missing_count: int
    median: float
    mean: float
    scale: float

    def filled(self) -> Column:
        """Return the feature with nulls imputed using the training median."""
        return coalesce(self.name, lit(self.median))

    def standardised(self) -> Column:
        """Return the imputed feature's z-score, using the training mean and standard deviation."""
        return (self.filled() - self.mean) / self.scale


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and their statistics. All-null features are excluded from ``features``."""

    rows: DataFrame
    row_count: int
    rain_rows: int
    features: tuple[FeatureStatistics, ...]

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.rain_rows < self.row_count


def split_by_time(
    gold: DataFrame, cutoff: date = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split into train (before ``cutoff``) and test (on or after it) to avoid temporal leakage."""
    return gold.filter(col("date") < cutoff), gold.filter(col("date") >= cutoff)


def split_name(cutoff: date = HOLDOUT_START) -> Column:
    """Return a ``split`` column marking rows ``train`` or ``test``, as in :func:`split_by_time`."""
    return when(col("date") < cutoff, "train").otherwise("test").alias("split")


def split_summary(gold: DataFrame, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Return the row count, rainy row count, station count and date range of each split."""
    return gold.groupBy(split_name(cutoff)).agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("rain_rows"),
        count_distinct("station_id").alias("station_count"),
        *period(),
    )


def prepare_training(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> TrainingSet:
    """Compute each feature's exact median, mean and scale.

    ``train_df`` is scanned several times here and again during fitting, so it should be a stored
    table.
    """

    def unpivot_features(groups: Container[int]) -> DataFrame:
        """Return one row per feature value, reading only features whose index is in ``groups``."""
        columns = (
            name if group in groups else lit(None)
            for group, name in enumerate(features)
        )
        return train_df.select(
            LABEL, posexplode(array(*columns)).alias("group", "value")
        )

    # A narrow aggregate gets whole-stage codegen and is faster than a wide one over all columns.
    summaries = sorted(
        unpivot_features(range(len(features)))
        .groupBy("group")
        .agg(
            *extent(),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            count("*").alias("rows"),
            F.sum(LABEL).alias("rain_rows"),
        )
        .collect()
    )
    if not summaries:
        return TrainingSet(train_df, row_count=0, rain_rows=0, features=())
    feature_stats = [
        _compute_imputed_statistics(features[index], summaries[index], median)
        for index, (median,) in exact_quantiles(
            unpivot_features, summaries, [0.5]
        ).items()
    ]
    return TrainingSet(
        train_df, summaries[0].rows, summaries[0].rain_rows, tuple(feature_stats)
    )


def _compute_imputed_statistics(
    name: str, summary: Row, median: float
) -> FeatureStatistics:
    """Derive post-imputation statistics from the summary and median, without another scan."""
    position = summary.group + 1
    missing_count = summary.rows - summary.size
    if summary.low == summary.high:
        return FeatureStatistics(
            name, position, missing_count, median, mean=median, scale=1.0
        )
    missing_ratio = missing_count / summary.rows
    delta = median - summary.mean
    variance = (1 - missing_ratio) * (summary.variance + missing_ratio * delta**2)
    mean = summary.mean + missing_ratio * delta
    return FeatureStatistics(
        name, position, missing_count, median, mean, math.sqrt(variance) or 1.0
    )


def statistics_table(
    spark: SparkSession, features: Sequence[FeatureStatistics]
) -> DataFrame:
    """Return the training statistics as one row per feature."""
    schema = build_schema(
        build_schema(feature=TEXT, position=INT, missing_count=LONG),
        double_schema("median", "mean", "scale"),
    )
    return create_small_df(spark, map(astuple, features), schema)


def feature_matrix(
    gold: DataFrame, keep: Sequence[str] = (), cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the ``keep`` columns, ``split``, label and standardised features of every gold row.

    Features are standardised using statistics from the training split only.
    """
    train_df, _ = split_by_time(gold, cutoff)
    standardised = {
        feature.name: feature.standardised()
        for feature in prepare_training(train_df).features
    }
    null_column = lit(None).cast("double")
    features = [standardised.get(name, null_column).alias(name) for name in FEATURES]
    return gold.select(*keep, split_name(cutoff), LABEL, *features)
