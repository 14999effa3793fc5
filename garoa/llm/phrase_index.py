"""A positional inverted index of a corpus, with phrase and proximity search.

The corpus is split into segments of a few megabytes, each with its own posting list per term.
Building the index therefore needs no shuffle, and posting lists stay short even for common terms.
Terms are the words of ``garoa.llm.words`` with A-Z lowercased, compared as strings.

A search routes each phrase only to the segments that contain its rarest term by corpus frequency.
Within a segment, it starts from the phrase's shortest posting list, shifts those positions by the
term's offset in the phrase, and intersects them with the other posting lists, shortest first.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_remove,
    col,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    split,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from garoa.llm.arrays import (
    bounded_slices,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from garoa.llm.corpus import (
    build_record_batch,
    stored,
    text_or_empty,
    text_slices,
    select_texts,
)
from garoa.llm.words import find_words
from garoa.operators.relational import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from garoa.schemas import INT, LONG, TEXT, build_schema

# A term's ``positions`` are word offsets from the start of the segment. The empty term never matches
# a word and marks the segment's directory row: its document ids, their starts and the end offset.
_INDEX_SCHEMA = build_schema(
    segment=LONG,
    term=TEXT,
    count=INT,
    positions=ArrayType(INT),
    doc_ids=ArrayType(LONG),
)
_DIRECTORY_TERM = ""
_MATCHES_SCHEMA = build_schema(
    phrase_id=LONG, segment=LONG, slot=INT, doc_id=LONG, start=INT, length=INT
)


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into index terms. A null text produces an empty array."""
    lowercased = translate(
        text_or_empty(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return array_remove(split(lowercased, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = 4 << 20
) -> "PhraseIndex":
    """Build a positional index of every word in ``docs`` and write it to ``path``.

    Rows are keyed by ``segment`` and ``slot``, so duplicate rows and rows with a null id are
    indexed like any other. A text longer than ``segment_bytes`` gets its own segment.
    """

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            text_slices(batches, segment_bytes), first_segment
        ):
            words = find_words(pc.ascii_lower(batch["text"]))
            yield build_record_batch(
                _INDEX_SCHEMA,
                segment=[segment],
                term=[_DIRECTORY_TERM],
                positions=[words.offsets.tolist()],
                doc_ids=[batch["doc_id"].to_pylist()],
            )
            encoded = pc.dictionary_encode(words.strings())
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            counts = np.bincount(term_ids)
            positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
                np.int32
            )
            yield build_record_batch(
                _INDEX_SCHEMA,
                segment=np.full(len(counts), segment),
                term=encoded.dictionary,
                count=counts,
                positions=build_list_array(positions, lengths_to_offsets(counts)),
            )

    writer = select_texts(docs).mapInArrow(build_postings, _INDEX_SCHEMA).write
    writer.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> "PhraseIndex":
    """Load an index written by ``build_index``."""
    return PhraseIndex(spark.read.schema(_INDEX_SCHEMA).parquet(path))


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index backed by a stored table of posting lists."""

    table: DataFrame

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``slot``, ``doc_id`` and ``n_words`` of every indexed row."""
        starts, slot = col("positions"), col("slot")
        n_words = (starts[slot + 1] - starts[slot]).cast("long").alias("n_words")
        return (
            self.table.filter(col("term") == _DIRECTORY_TERM)
            .select("segment", starts, posexplode("doc_ids").alias("slot", "doc_id"))
            .select("segment", "slot", "doc_id", n_words)
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_size: int = 100_000
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, given as ``phrase_id`` (long) and ``terms`` columns.

        Each result row has the ``phrase_id``, the document's ``segment``, ``slot`` and ``doc_id``,
        the match's zero-based word offset ``start``, and the phrase's ``length``. The first term
        occurs at ``start``, and every other term within ``slop`` words of its expected position, in
        the same document. A phrase without terms matches nothing.

        A task holds one segment's posting lists and about ``block_size`` phrases at a time.
        """
        num_blocks = max(1, math.ceil(phrases.count() / block_size))
        block = pmod(xxhash64("phrase_id"), lit(num_blocks)).alias("block")
        phrases = phrases.select(
            col("phrase_id").cast("long"),
            array_remove(array_compact("terms"), _DIRECTORY_TERM).alias("terms"),
            block,
        )
        terms_with_directory = explode(array_append("terms", _DIRECTORY_TERM)).alias(
            "term"
        )
        query_terms = stored(phrases.select("block", terms_with_directory).distinct())
        posting_lists = prefilter_by_keys(self.table, query_terms, ["term"])

        frequencies = posting_lists.groupBy("term").agg(
            F.sum("count").alias("frequency")
        )
        phrase_terms = phrases.select("phrase_id", explode("terms").alias("term"))
        # A term missing from the corpus has a null frequency, sorts first and matches no segment.
        rarest_terms = (
            lookup_join(phrase_terms, frequencies, ["term"], "left")
            .groupBy("phrase_id")
            .agg(min_by("term", struct("frequency", "term")).alias("term"))
        )
        keyed_phrases = stored(phrases.join(rarest_terms, "phrase_id"))
        term_segments = posting_lists.select(col("segment").alias("to_segment"), "term")
        routed_phrases = term_segments.join(keyed_phrases, "term").drop("term")
        block_postings = self.table.join(broadcast_if_small(query_terms), "term").drop(
            "count"
        )

        def search_segment(postings: pa.Table, queries: pa.Table) -> pa.Table:
            matches = (
                list(_match_phrases(postings, queries, slop)) if len(queries) else []
            )
            return pa.Table.from_batches(
                matches or [build_record_batch(_MATCHES_SCHEMA, phrase_id=[])]
            )

        cogrouped = block_postings.groupBy("segment", "block").cogroup(
            routed_phrases.groupBy("to_segment", "block")
        )
        return cogrouped.applyInArrow(search_segment, _MATCHES_SCHEMA)


def _match_phrases(
    postings: pa.Table, queries: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of matches for the phrase queries within one segment."""
    vocabulary = postings["term"].combine_chunks()
    terms = queries["terms"].combine_chunks()
    positions, offsets = unpack_list_array(postings["positions"].combine_chunks())
    directory_row = vocabulary.index(_DIRECTORY_TERM).as_py()
    doc_starts = positions[offsets[directory_row] : offsets[directory_row + 1]].astype(
        np.int64
    )
    # Flatten the posting lists into one sorted array of (term id, position) keys. Missing terms map
    # to an extra empty list at the end.
    keys = np.append(
        offsets_to_row_indices(offsets) << 32 | positions, np.iinfo(np.int64).max
    )
    term_counts = np.append(np.diff(offsets), 0)

    lengths = terms.value_lengths().to_numpy()
    phrase_offsets = lengths_to_offsets(lengths)
    term_to_phrase = offsets_to_row_indices(phrase_offsets)
    term_ids = (
        pc.index_in(terms.flatten(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )
    frequency_order = np.lexsort((term_counts[term_ids], term_to_phrase))
    term_ids = term_ids[frequency_order]
    term_offsets = frequency_order - phrase_offsets[term_to_phrase]

    rarest_ids = term_ids[phrase_offsets[:-1]]
    for chunk in bounded_slices(term_counts[rarest_ids] * (2 * slop + 1), 1 << 20):
        phrase = np.repeat(
            np.arange(chunk.start, chunk.stop), term_counts[rarest_ids[chunk]]
        )
        position = positions[
            concat_ranges(offsets[rarest_ids[chunk]], term_counts[rarest_ids[chunk]])
        ]
        candidate_starts = (position - term_offsets[phrase_offsets[phrase]])[
            :, None
        ] + np.arange(-slop, slop + 1)
        in_bounds = (candidate_starts >= 0) & (candidate_starts < doc_starts[-1])
        phrase, start = np.divmod(
            np.unique((phrase[:, None] << 32 | candidate_starts)[in_bounds]), 1 << 32
        )
        slot = np.searchsorted(doc_starts, start, "right") - 1
        for step in range(lengths[chunk].max()):
            term = phrase_offsets[phrase] + np.minimum(step, lengths[phrase] - 1)
            position = start + term_offsets[term]
            term_slop = slop * (term_offsets[term] > 0)
            low = term_ids[term] << 32 | np.maximum(
                position - term_slop, doc_starts[slot]
            )
            high = term_ids[term] << 32 | np.minimum(
                position + term_slop, doc_starts[slot + 1] - 1
            )
            is_match = keys[np.searchsorted(keys, low)] <= high
            phrase = phrase[is_match]
            start = start[is_match]
            slot = slot[is_match]
        yield build_record_batch(
            _MATCHES_SCHEMA,
            phrase_id=queries["phrase_id"].to_numpy()[phrase],
            segment=queries["to_segment"].to_numpy()[phrase],
            slot=slot,
            doc_id=postings["doc_ids"][directory_row].values.take(slot),
            start=start - doc_starts[slot],
            length=lengths[phrase],
        )
