"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All stages but the last preserve the input columns.

Every stage uses ``doc_id`` as the key: rows with a null id are dropped, and duplicate ids are
resolved by keeping the lexicographically greatest text. Null text is treated as empty, and text is
never truncated. Other columns may be null or have any name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from garoa.llm import decontamination, jaccard_join, passages, pieces, toxicity
from garoa.llm.corpus import (
    SLICE_BYTES,
    deduplicate_by_id,
    scratch_dir,
    stored,
    tokenizer_path,
)
from garoa.llm.queries import PIECE_MODEL, toxicity_model
from garoa.llm.tables import read_table
from garoa.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(deduplicate_by_id(docs), toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and update ``n_chars``."""
    return passages.remove_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, including EOS, with id and decoded text checksums."""
    docs = deduplicate_by_id(docs)
    model_path = tokenizer_path(PIECE_MODEL)
    # Use small slices because shuffles in earlier stages have already grown the executor heaps.
    encoded = pieces.encode_pieces(
        docs, model_path, with_decoded=True, slice_bytes=SLICE_BYTES
    )
    return pieces.with_digests(encoded)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    The final result is written to ``output``, or to the shared scratch directory by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_dir(spark) as tmp_dir:
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), f"{tmp_dir}/{name}")
        _, last_stage = STAGES[-1]
        return stored(last_stage(spark, docs, sf_dir), output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables, options.output)
