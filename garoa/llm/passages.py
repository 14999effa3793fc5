"""Substring deduplication: remove exact or near duplicates of passages in earlier documents.

Tokens are word shingles. A passage begins and ends with the same tokens as its source passage.

1. Every text is reduced to its compact windows under each of a few hash functions.
2. Windows with the same min-hash collide. An interval join finds the passages that collide under
   enough hash functions, and only these candidate ``excerpts`` are processed further.
3. Excerpts that collide with the same document are partitioned into bounded-size blocks. Within a
   block, each is verified against earlier ones by exact Jaccard similarity (``excerpt_block``).
4. The few spans that might still have a source elsewhere are checked against other blocks
   (``further_sources``).

Exact duplicates are never missed, and only matching document pairs are materialized as rows.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from garoa.llm.corpus import (
    build_record_batch,
    deduplicate_by_id,
    let,
    scratch_dir,
    stored,
    text_or_empty,
    select_texts,
)
from garoa.llm.excerpt_block import MATCH, PLACE, ExcerptBlock
from garoa.llm.excerpts import EXCERPTS_SCHEMA, PassageSettings, find_candidate_excerpts
from garoa.llm.further_sources import find_cross_block_matches
from garoa.operators.relational import broadcast_if_small, union_all
from garoa.schemas import LONG, build_schema
from garoa.session import eager_shuffle_cleanup

_VERIFIED_SCHEMA = build_schema(
    EXCERPTS_SCHEMA, matches=ArrayType(MATCH), first_tokens=ArrayType(LONG)
)


def find_matches(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the possibly overlapping spans that ``find_passages`` merges, each with its source.

    A span is similar to the words ``[source_first_word, source_end_word)`` of ``source_id``. Every
    duplicated word is covered by a span, but not all of its sources are reported.
    """
    return _find_matches(select_texts(deduplicate_by_id(docs)), settings)


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find each maximal passage that is similar to one in a document with a smaller id.

    Each row has ``doc_id``, the zero-based word range ``[first_word, end_word)``, the UTF-8 byte
    range ``[first_byte, end_byte)`` extending to the next word, and the smallest ``source_id`` it
    was verified against. Case and ASCII punctuation are ignored. Repetition within a single document
    is not reported, and texts that are null, empty or shorter than a passage produce no rows. The
    input is deduplicated with ``deduplicate_by_id``.
    """
    return _merge_passages(find_matches(docs, settings))


def report_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each ``doc_id``, its ordered duplicate ``passages``, and its ``text`` without them."""
    text = _strip_passages(col("doc.text"), col("passages")).alias("text")
    return _with_passages(docs, settings).select("doc_id", "passages", text)


def remove_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages from the documents, keeping only the first occurrence of each.

    A document is dropped if all its words are removed. If only some are, ``n_chars`` is recomputed
    when that column exists. Other documents are unchanged, including those with null text.
    """
    doc, passages = col("doc"), col("passages")
    result = _with_passages(docs, settings)
    result = result.withColumn(
        "doc", doc.withField("text", _strip_passages(doc["text"], passages))
    )
    if "n_chars" in docs.columns:
        length = F.length(doc["text"]).cast(docs.schema["n_chars"].dataType)
        n_chars = when(size(passages) > 0, length).otherwise(doc["n_chars"])
        result = result.withColumn("doc", doc.withField("n_chars", n_chars))
    has_word = doc["text"].rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")
    return result.filter((size(passages) == 0) | has_word).select("doc.*")


def _with_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    docs = deduplicate_by_id(docs)
    passages = broadcast_if_small(
        stored(_merge_passages(_find_matches(select_texts(docs), settings)))
    )
    sorted_passages = sort_array(collect_list(struct(*PLACE.names, "source_id")))
    return (
        docs.select("doc_id", struct("*").alias("doc"))
        .join(
            passages.groupBy("doc_id").agg(sorted_passages.alias("passages")),
            "doc_id",
            "left",
        )
        .withColumn("passages", coalesce("passages", array()))
    )


def _strip_passages(text: Column, passages: Column) -> Column:
    def concat_remaining_text(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), passages["end_byte"])
        ends = array_append(passages["first_byte"], F.length(text_bytes))
        parts = zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return concat_ws("", parts.cast("array<string>"))

    stripped_text = let(text_or_empty(text).cast("binary"), concat_remaining_text)
    return when(size(passages) > 0, stripped_text).otherwise(text)


def _find_matches(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    def verify_block(excerpts: pa.Table) -> pa.Table:
        block = ExcerptBlock(excerpts, settings)
        match_columns = {
            "matches": block.find_matches(),
            "first_tokens": block.first_tokens(),
        }
        input_columns = {name: block.rows[name] for name in EXCERPTS_SCHEMA.names}
        return pa.Table.from_batches(
            [build_record_batch(_VERIFIED_SCHEMA, **input_columns, **match_columns)]
        )

    spark = texts.sparkSession
    with scratch_dir(spark) as folder, eager_shuffle_cleanup(spark):
        blocks = find_candidate_excerpts(texts, settings, folder).groupBy("block")
        verified = stored(
            blocks.applyInArrow(verify_block, _VERIFIED_SCHEMA), f"{folder}/verified"
        )
        match_dfs = [
            verified.select("doc_id", "matches"),
            *find_cross_block_matches(verified, settings, folder),
        ]
        return stored(union_all(match_dfs).select("doc_id", inline("matches")))


def _merge_passages(passages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages. A document has fewer passages than words."""
    window = Window.partitionBy("doc_id").orderBy("first_word")
    max_previous_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("begins", col("first_word") > max_previous_end)
        .withColumn("number", count_if("begins").over(window))
        .groupBy("doc_id", "number")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("first_byte").alias("first_byte"),
            F.max("end_byte").alias("end_byte"),
            F.min("source_id").alias("source_id"),
        )
        .drop("number")
    )
