"""Predefined queries that apply each operator to a full table from an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from garoa.llm import (
    clustering,
    decontamination,
    jaccard_join,
    packing,
    passages,
    pieces,
    prefix_counts,
    quality_rules,
    ranked_search,
    rule_ensemble,
    token_files,
    toxicity,
    warc,
)
from garoa.llm.corpus import tokenizer_path
from garoa.llm.labelled import in_fold
from garoa.llm.tables import read_table
from garoa.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# (number of folds, held-out fold) for each classifier.
TOXICITY_HOLDOUT, QUALITY_HOLDOUT = (4, 2), (5, 0)
QUALITY_THRESHOLD = 0.3
WORD_END_ID, SEQUENCE_TOKENS = 1, 4096
CLUSTERS = 8
EMBEDDING_DIMENSIONS = 64
CLUSTER_SEED = 3


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_pieces(docs, tokenizer_path(PIECE_MODEL), with_decoded=True)
    return pieces.with_digests(encoded).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark)
    token_files.write_token_files(
        docs, path, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return token_files.read_token_files(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its failed rules and the current policy's decision."""
    ledger = quality_rules.build_ledger(read_table(spark, data_dir, "documents"))
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_any(quality_rules.BASE_RULES).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-gram matches, and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, and read back each record's metadata."""
    path = new_scratch_path(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count at Jaccard similarity >= 0.8."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents")).classes()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    lengths = transform(
        "passages", lambda passage: passage["end_word"] - passage["first_word"]
    )
    return passages.report_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size("passages") > 0).alias("has_repeats"),
        size("passages").cast("long").alias("n_passages"),
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_words_removed"
        ),
        "passages",
        "text",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 context tokens."""
    docs = read_table(spark, data_dir, "documents")
    n_tokens = prefix_counts.total_tokens(col("prefix_tokens"))
    return prefix_counts.build_prefix_tables(
        docs, tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return ranked_search.rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    packed = packing.pack_documents(docs, tokenizer, WORD_END_ID, SEQUENCE_TOKENS)
    checksums = packed.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return checksums.join(packed.places, ["doc_id", "piece"])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to eight clusters, with distances, inertia and centroid digests."""
    vectors = read_table(spark, data_dir, "embeddings")
    result = clustering.cluster_vectors(
        vectors, CLUSTERS, EMBEDDING_DIMENSIONS, seed=CLUSTER_SEED
    )
    components = col("centroid").cast("array<string>")
    (inertia,) = result.clusters.agg(F.sum("inertia")).first()
    return result.assignments.join(broadcast(result.clusters), "cluster").select(
        *result.assignments.columns,
        col("inertia").alias("cluster_inertia"),
        lit(inertia).cast("long").alias("inertia"),
        sha2(concat_ws(",", components), 256).alias("centroid_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one of four folds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select("doc_id", score)
    return _select_predictions(scored, in_fold(*TOXICITY_HOLDOUT), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = rule_ensemble.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, QUALITY_THRESHOLD)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
