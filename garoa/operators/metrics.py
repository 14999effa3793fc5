"""Evaluation metrics for rain forecasts. Inputs have a ``probability`` and a binary ``label``.

Rows where either is null are ignored. Rain is predicted when ``probability >= threshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    inline,
    inline_outer,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    rint,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from garoa.functions.numeric import ratio_or_zero, round_half_even
from garoa.functions.weather import RAIN_THRESHOLD, forecast_status
from garoa.operators.ordering import rank_report

# Class names used in the report for labels 0 and 1.
DRY_CLASS, RAIN_CLASS = "Sem Chuva", "Chuva"
# Decimal places for published probabilities and metrics.
DISPLAY_DECIMALS = 4

# Approximating each class with this many quantiles at this accuracy bounds the ROC AUC error
# by 1 / points + 2 / accuracy = 0.0012.
_CURVE_POINTS = 1_000
_CURVE_ACCURACY = 10_000


def with_decision(scores: DataFrame, threshold: float = RAIN_THRESHOLD) -> DataFrame:
    """Add the published forecast columns. The threshold applies to the unrounded probability."""
    will_rain = col("probability") >= threshold
    return scores.withColumns(
        {
            "shown_probability": round_half_even(col("probability"), DISPLAY_DECIMALS),
            "will_rain": will_rain,
            "status": forecast_status(will_rain),
        }
    )


def _filter_labelled_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(col("probability").isNotNull() & col("label").isNotNull())


def _class_counts() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(tp * 2, tp * 2 + fp + fn)


def _cumulative_negatives(partition_by: Sequence[str], order_by: str) -> Column:
    preceding = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("negatives").over(preceding), lit(0)).cast("double")


def _concordant_pairs(partition_by: Sequence[str]) -> Column:
    """Count concordant pairs in the group, given one row per distinct score. Ties count as half."""
    return col("positives") * (
        _cumulative_negatives(partition_by, "probability") + col("negatives") / 2
    )


def compute_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = RAIN_THRESHOLD
) -> DataFrame:
    """Compute ``positives``, ``negatives``, exact ``roc_auc`` and rain-class ``f1`` per group.

    ROC AUC requires sorting each group's scores, and the data may be skewed towards one model. The
    distinct scores are therefore range-partitioned. Concordant pairs are counted within partitions,
    then across them using only partition totals. ROC AUC is null for a group with a single class.
    """
    positives = col("positives")
    negatives = col("negatives")
    predicted = (col("probability") >= threshold).cast("int")
    partition_totals = (
        _filter_labelled_scores(scores)
        .groupBy(*by, "probability")
        .agg(*_class_counts())
        .repartitionByRange(*by, "probability")
        .withColumn("range", spark_partition_id())
        .withColumns(
            {
                "won": _concordant_pairs([*by, "range"]),
                "tp": positives * predicted,
                "fp": negatives * predicted,
            }
        )
        .groupBy(*by, "range")
        .agg(*_sums("positives", "negatives", "won", "tp", "fp"))
    )
    return (
        partition_totals.withColumn(
            "won", col("won") + positives * _cumulative_negatives(by, "range")
        )
        .groupBy(*by)
        .agg(*_sums("positives", "negatives", "won", "tp", "fp"))
        .select(
            *by,
            positives,
            negatives,
            try_divide("won", positives.cast("double") * negatives).alias("roc_auc"),
            _f1(col("tp"), col("fp"), positives - col("tp")).alias("f1"),
        )
    )


def compute_rounded_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = RAIN_THRESHOLD
) -> DataFrame:
    """Return :func:`compute_metrics` with ROC AUC and F1 rounded for display."""
    rounded = {
        name: round_half_even(col(name), DISPLAY_DECIMALS) for name in ("roc_auc", "f1")
    }
    return compute_metrics(scores, by, threshold).withColumns(rounded)


def build_leaderboard(
    scores: DataFrame, threshold: float = RAIN_THRESHOLD
) -> DataFrame:
    """Rank models by rounded ROC AUC, highest first."""
    metrics = compute_rounded_metrics(scores, ["model"], threshold).select(
        "model", "roc_auc", "f1"
    )
    return rank_report(metrics, [desc_nulls_last("roc_auc"), "model"])


def approx_roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.002 in a single pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. Unlike fixed-width bins,
    this preserves the error bound when the scores are concentrated in a narrow range.
    """
    midpoints = ", ".join(
        f"{(index + 0.5) / _CURVE_POINTS}D" for index in range(_CURVE_POINTS)
    )

    def build_class_quantiles(label: int) -> Column:
        class_probability = when(col("label") == label, col("probability"))
        quantiles = percentile_approx(
            class_probability, expr(f"array({midpoints})"), _CURVE_ACCURACY
        )
        return transform(
            quantiles,
            lambda q: struct(q.alias("probability"), lit(label).alias("label")),
        )

    sketches = (
        _filter_labelled_scores(scores)
        .groupBy(*by)
        .agg(
            struct(*_class_counts()).alias("counts"),
            concat(build_class_quantiles(1), build_class_quantiles(0)).alias(
                "stand_ins"
            ),
        )
    )
    total_pairs = F.sum("positives") * F.sum("negatives")
    return (
        sketches.select(*by, "counts", inline_outer("stand_ins"))
        .groupBy(*by, "counts", "probability")
        .agg(*_class_counts())
        .withColumn("won", _concordant_pairs(by))
        .groupBy(*by, "counts")
        .agg(try_divide(F.sum("won"), total_pairs).alias("auc_estimate"))
        .select(*by, "counts.*", "auc_estimate")
    )


def confusion_counts(
    scores: DataFrame, by: Sequence[str], threshold: float = RAIN_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts per group, with rain as the positive class."""
    predicted = col("probability") >= threshold
    actual = col("label") == 1
    return (
        _filter_labelled_scores(scores)
        .groupBy(*by)
        .agg(
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & actual).alias("fn"),
            count_if(~predicted & ~actual).alias("tn"),
        )
    )


def classification_report(
    scores: DataFrame, by: Sequence[str], threshold: float = RAIN_THRESHOLD
) -> DataFrame:
    """Return five rows per group: per-class precision, recall and F1, accuracy and two averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    dry_support, rain_support = tn + fp, tp + fn
    total_support = dry_support + rain_support

    def compute_class_metrics(
        class_tp: Column, class_fp: Column, class_fn: Column
    ) -> list[Column]:
        precision = ratio_or_zero(class_tp, class_tp + class_fp)
        return [
            precision,
            ratio_or_zero(class_tp, class_tp + class_fn),
            _f1(class_tp, class_fp, class_fn),
        ]

    def build_row(name: str, values: Sequence[Column], support: Column) -> Column:
        fields = [
            value.alias(metric)
            for value, metric in zip(values, ("precision", "recall", "f1"))
        ]
        return struct(lit(name).alias("line"), *fields, support.alias("support"))

    dry = compute_class_metrics(tn, fn, fp)
    rain = compute_class_metrics(tp, fp, fn)
    macro_avg = [(d + r) / 2 for d, r in zip(dry, rain)]
    weighted_avg = [
        (d * dry_support + r * rain_support) / total_support for d, r in zip(dry, rain)
    ]
    null_metric = lit(None).cast("double")
    report_rows = array(
        build_row(DRY_CLASS, dry, dry_support),
        build_row(RAIN_CLASS, rain, rain_support),
        build_row(
            "accuracy",
            [null_metric, null_metric, (tp + tn) / total_support],
            total_support,
        ),
        build_row("macro avg", macro_avg, total_support),
        build_row("weighted avg", weighted_avg, total_support),
    )
    return confusion_counts(scores, by, threshold).select(*by, inline(report_rows))


def threshold_sweep(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and F1 at each whole-percent threshold (0-100) and flag the best.

    Each row is counted once, at the highest threshold it meets. Cumulative sums over each group's
    101 thresholds then give the confusion counts.
    """
    probability = col("probability")
    threshold_pct = col("threshold_pct")
    nearest_pct = rint(probability * 100)
    floor_pct = (
        when(probability >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    histogram = (
        _filter_labelled_scores(scores)
        .groupBy(*by, floor_pct.alias("threshold_pct"))
        .agg(*_class_counts())
    )
    counts_map = map_from_entries(
        collect_list(struct(threshold_pct, struct("positives", "negatives")))
    )
    threshold_counts = (
        histogram.groupBy(*by)
        .agg(counts_map.alias("by_step"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .select(
            *by, threshold_pct, try_element_at("by_step", threshold_pct).alias("counts")
        )
    )

    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(threshold_pct.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    positives = zeroifnull("counts.positives")
    negatives = zeroifnull("counts.negatives")
    tp = F.sum(positives).over(cumulative_window)
    fp = F.sum(negatives).over(cumulative_window)
    return (
        threshold_counts.select(
            *by,
            threshold_pct,
            tp.alias("tp"),
            fp.alias("fp"),
            (F.sum(positives).over(group_window) - tp).alias("fn"),
            (F.sum(negatives).over(group_window) - fp).alias("tn"),
        )
        .withColumn("f1", _f1(col("tp"), col("fp"), col("fn")))
        .withColumn(
            "best",
            row_number().over(group_window.orderBy(desc("f1"), threshold_pct)) == 1,
        )
    )


def compute_calibration(
    scores: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with observed rain rate per group and probability bin.

    A fixed threshold is only comparable across models that are well calibrated. The Brier score
    is the mean squared error of the probabilities.
    """
    probability = col("probability")
    bin_index = (
        least(floor(probability * num_bins), lit(num_bins - 1))
        .cast("int")
        .alias("band")
    )
    return (
        _filter_labelled_scores(scores)
        .groupBy(*by, bin_index)
        .agg(
            count("*").alias("row_count"),
            avg(probability).alias("mean_probability"),
            avg("label").alias("rain_rate"),
            avg(F.pow(probability - col("label"), 2)).alias("brier_score"),
        )
    )
