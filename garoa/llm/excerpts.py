"""Find candidate passages: text spans whose compact windows have enough MinHash collisions.

An excerpt is the text of such a span plus a margin. Its hub is the document that most often holds
the first occurrence of its colliding hashes. Excerpts are partitioned into blocks by hub so that
likely duplicates can be verified together.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from garoa.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    build_string_array,
)
from garoa.llm.compact_windows import coverage, passage_ranges
from garoa.llm.corpus import build_record_batch, scratch_dir, stored, text_slices
from garoa.llm.spans import find_furthest_ends, merge_intervals
from garoa.llm.words import find_words, lower_words, mix64, ngram_hashes
from garoa.operators.relational import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from garoa.schemas import INT, LONG, TEXT, build_schema

# ``text`` runs from word ``first_word`` of the document to the start of the word after the excerpt.
EXCERPTS_SCHEMA = build_schema(
    block=LONG, doc_id=LONG, first_word=INT, first_byte=INT, text=TEXT
)

# ``key`` is the MinHash of the minimum-length passages that start in ``[low, low + starts)``.
_WINDOWS_SCHEMA = build_schema(key=LONG, doc_id=LONG, low=INT, starts=INT)
_SPANS_SCHEMA = build_schema(doc_id=LONG, first_word=INT, end_word=INT, hub=LONG)


@dataclass(frozen=True)
class PassageSettings:
    """Duplicate passage criteria and MinHash settings (``collisions`` of ``hashes`` must match).

    The defaults give 97% recall on minimum-length passages exactly at the threshold, and near-total
    recall on longer or more similar ones. A task verifies blocks of about ``block_words`` words.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    collisions: int = 2
    block_words: int = 1 << 18

    @property
    def width(self) -> int:
        """Number of tokens in a minimum-length passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def scores(self) -> tuple[int, int]:
        """Gain per shared token and cost per unshared token, such that similar sets score >= 0."""
        cost, denominator = (
            Fraction(self.threshold).limit_denominator(1000).as_integer_ratio()
        )
        return denominator - cost, cost


def find_candidate_excerpts(
    texts: DataFrame, settings: PassageSettings, folder: str
) -> DataFrame:
    """Return non-overlapping excerpts of each text as ``EXCERPTS_SCHEMA`` rows.

    Intermediate tables are written to ``folder``.
    """
    with scratch_dir(texts.sparkSession) as temp_dir:
        windows = stored(_build_windows(texts, settings), f"{temp_dir}/windows")
        # Materialize the keys so their shuffle files are freed before the join writes its own.
        shared_keys = stored(_find_shared_keys(windows), f"{temp_dir}/shared")
        collisions = lookup_join(windows, shared_keys, ["key"])
        spans = stored(_interval_join(collisions, settings), f"{folder}/stretches")
    assigned_spans = stored(
        _assign_blocks(spans, settings.block_words), f"{folder}/placed"
    )
    parts = sort_array(collect_list(struct("first_word", "end_word", "block")))
    spans_by_doc = (
        broadcast_if_small(assigned_spans).groupBy("doc_id").agg(parts.alias("parts"))
    )
    return (
        prefilter_by_keys(texts, assigned_spans, ["doc_id"])
        .join(spans_by_doc, "doc_id")
        .mapInArrow(_extract_excerpts, EXCERPTS_SCHEMA)
    )


def _build_windows(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    def compute_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 512 << 10):
            words = lower_words(batch["text"])
            tokens, offsets = ngram_hashes(
                words.hashes(), words.offsets, settings.shingle_words
            )
            for hash_idx in range(settings.hashes):
                hashes = mix64(tokens, hash_idx + 1)
                min_pos, low, high = passage_ranges(hashes, offsets, settings.width)
                row_idx = np.searchsorted(offsets, min_pos, "right") - 1
                yield build_record_batch(
                    _WINDOWS_SCHEMA,
                    key=hashes[min_pos].view(np.int64),
                    doc_id=batch["doc_id"].take(row_idx),
                    low=low - offsets[row_idx],
                    starts=high - low,
                )

    return texts.mapInArrow(compute_windows, _WINDOWS_SCHEMA)


def _find_shared_keys(windows: DataFrame) -> DataFrame:
    """Return the MinHash keys found in multiple documents, each with its lowest document ID."""
    id_ranges = windows.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return id_ranges.filter("first_id < last_id").drop("last_id")


def _interval_join(collisions: DataFrame, settings: PassageSettings) -> DataFrame:
    """Merge each document's colliding windows into candidate spans.

    A hash function's windows are disjoint within a document, so the number of overlapping windows
    equals the number of colliding hashes.
    """

    def merge_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["extent"].to_numpy(), 1 << 20):
                yield _build_span_batch(batch[chunk], settings)

    return (
        collisions.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            (F.max(col("low") + col("starts")) + 3 * settings.passage_words).alias(
                "extent"
            ),
            collect_list(struct("low", "starts", "first_id")).alias("windows"),
        )
        .filter(size("windows") >= settings.collisions)
        .mapInArrow(merge_windows, _SPANS_SCHEMA)
    )


def _build_span_batch(
    docs: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    # Use batch-wide word positions, with padding after each document to leave room for margins.
    doc_offsets = lengths_to_offsets(docs["extent"].to_numpy())
    row_idx = offsets_to_row_indices(
        lengths_to_offsets(docs["windows"].value_lengths().to_numpy())
    )
    low, num_starts, first_id = (
        field.to_numpy() for field in docs["windows"].flatten().flatten()
    )
    low = low + doc_offsets[row_idx]
    is_candidate = (
        coverage(low, low + num_starts, doc_offsets[-1]) >= settings.collisions
    )
    start, high = np.flatnonzero(np.diff(is_candidate, prepend=False)).reshape(-1, 2).T

    # A matching span may extend past its collisions, and a long one may bridge a gap between them.
    doc_idx, (gain, cost) = (
        np.searchsorted(doc_offsets, start, "right") - 1,
        settings.scores,
    )
    start = np.maximum(start - settings.width, doc_offsets[doc_idx])
    merged_idx, end = merge_intervals(
        start, high + settings.passage_words + settings.width
    )
    doc_idx = doc_idx[merged_idx]
    start = start[merged_idx]
    score = (gain + cost) * lengths_to_offsets(end - start)[:-1] - cost * start
    merged_idx, end = merge_intervals(
        start, end[find_furthest_ends(doc_idx, score, score + gain * (end - start))]
    )
    doc_idx = doc_idx[merged_idx]
    start = start[merged_idx]

    # Choose the hub: each window votes for its ``first_id`` once per start with enough collisions.
    candidates_before = lengths_to_offsets(is_candidate)
    span_idx = np.searchsorted(end, low, "right")
    votes = candidates_before[low + num_starts] - candidates_before[low]
    order = np.lexsort((first_id, span_idx))
    order = order[votes[order] > 0]
    group_starts = run_offsets(span_idx[order], first_id[order])[:-1]
    votes = np.add.reduceat(votes[order], group_starts)
    order = order[group_starts]
    order = order[np.lexsort((-votes, span_idx[order]))]
    return build_record_batch(
        _SPANS_SCHEMA,
        doc_id=docs["doc_id"].take(doc_idx),
        first_word=start - doc_offsets[doc_idx],
        end_word=end - doc_offsets[doc_idx],
        hub=first_id[order[run_offsets(span_idx[order])[:-1]]],
    )


def _assign_blocks(spans: DataFrame, block_words: int) -> DataFrame:
    """Split large hubs into dedicated blocks and hash small hubs into shared blocks."""
    word_count = F.sum(col("end_word") - col("first_word")).alias("words")
    num_shared_blocks = math.ceil((spans.agg(word_count).first()[0] or 1) / block_words)
    salt = pmod(xxhash64("doc_id", "first_word"), ceil(col("words") / block_words))
    dedicated_block = xxhash64("hub", salt)
    shared_block = pmod(xxhash64("hub"), lit(num_shared_blocks))
    with_hub_size = lookup_join(spans, spans.groupBy("hub").agg(word_count), ["hub"])
    block = when(4 * col("words") > block_words, dedicated_block).otherwise(
        shared_block
    )
    return with_hub_size.select(
        "doc_id", "first_word", "end_word", block.alias("block")
    )


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        words = find_words(docs["text"])
        text_bytes = pc.binary_length(docs["text"]).to_numpy()
        row_idx = offsets_to_row_indices(
            lengths_to_offsets(docs["parts"].value_lengths().to_numpy())
        )
        first_word, end_word, block = (
            field.to_numpy() for field in docs["parts"].flatten().flatten()
        )
        word_starts = np.append(words.starts, len(words.data))
        text_start = words.text_starts[row_idx]
        first_byte = word_starts[words.offsets[row_idx] + first_word]
        end_byte = word_starts.take(words.offsets[row_idx] + end_word, mode="clip")
        byte_ranges = np.column_stack(
            [first_byte, np.minimum(end_byte, text_start + text_bytes[row_idx])]
        )
        yield build_record_batch(
            EXCERPTS_SCHEMA,
            block=block,
            doc_id=docs["doc_id"].take(row_idx),
            first_word=first_word,
            first_byte=first_byte - text_start,
            text=build_string_array(words.data, byte_ranges.ravel()).take(
                2 * np.arange(len(row_idx))
            ),
        )
