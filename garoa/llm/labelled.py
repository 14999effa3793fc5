"""Training samples and holdout folds for document classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from garoa.llm.corpus import deduplicate_by_id, stored, select_texts
from garoa.operators.relational import broadcast_if_small


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Rows with a null id belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, with ``doc_id``, full ``text`` and ``label``.

    Rows are selected by a hash of the id, so the sample does not depend on partitioning or row
    order. Labels other than 0 and 1, and labels of unknown documents, are ignored. Conflicting
    labels resolve to 1. The sample is materialized, so the corpus texts are scanned only once,
    however many passes training makes.
    """
    sampled_labels = stored(
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = select_texts(docs).join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    return deduplicate_by_id(stored(sample.hint("rebalance")))


def smoothed_base_rate(num_positives: int, num_rows: int) -> float:
    """Return the positive rate with Laplace (add-one) smoothing, so it is never 0 or 1."""
    return (num_positives + 1) / (num_rows + 2)
