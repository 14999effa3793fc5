"""Exact top-k BM25 search: term-at-a-time on short posting lists, document-at-a-time on long ones.

The corpus is split into segments, each with its own posting lists, so indexing needs no shuffle
and every list fits in one task. Term weights and length normalisation use corpus-wide statistics.

Within a segment, a query's short lists are summed into accumulators, the k-th largest of which is
a lower bound on the top-k scores. The accumulators then act as an extra cursor, bounded by their
maximum, in a MaxScore pass over the long lists (Fontoura et al., 2011). Scores are integers, so
they are independent of summation order and the per-segment results merge exactly.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from garoa.llm.arrays import (
    unpack_list_array,
    build_list_array,
    offsets_to_row_indices,
    run_offsets,
)
from garoa.llm.corpus import (
    build_record_batch,
    deduplicate_by_id,
    scratch_dir,
    stored,
    text_slices,
    select_texts,
)
from garoa.llm.phrase_index import extract_terms
from garoa.llm.words import find_words
from garoa.operators.relational import broadcast_if_small, prefilter_by_keys
from garoa.schemas import INT, LONG, TEXT, build_schema

# Each posting list stores the document frequency (``docs``), segment-local document indices
# (``slots``) and term frequencies (``counts``). The row with the empty term is the segment
# directory, which stores the sorted document ids and the document lengths.
_INDEX = build_schema(
    build_schema(segment=LONG, term=TEXT, docs=INT, total=LONG),
    build_schema(slots=ArrayType(INT), counts=ArrayType(INT), doc_ids=ArrayType(LONG)),
)
_DIRECTORY = ""
_HITS = build_schema(query=LONG, doc_id=LONG, score=LONG)
_END = 1 << 31


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with IDF scaled by 10**3 and the TF component by 10**6."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, docs: Column, total_docs: int) -> Column:
        """Return the IDF weight of a term with document frequency ``docs``."""
        return floor(1000 * log(float(2 * total_docs + 2) / (2 * docs + 1)))

    def damping(
        self, lengths: np.ndarray, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1000."""
        scaled_lengths = [
            self.b_percent * n * total_docs // total_terms for n in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )

    def share(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated TF component for the term frequencies in ``counts``."""
        return 10**9 * counts // (1000 * counts + length_norms)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Run ``RankedIndex.search`` against a temporary index that is deleted afterwards."""
    with scratch_dir(docs.sparkSession) as tmp_dir:
        return stored(
            build_ranked_index(docs, f"{tmp_dir}/index").search(items, k, scoring)
        )


def build_ranked_index(
    docs: DataFrame, path: str, segment_bytes: int = 16 << 20
) -> "RankedIndex":
    """Build an inverted index of term frequencies and write it to ``path``.

    Tokenization matches ``extract_terms``. Null, empty and wordless texts are excluded from the
    corpus, and a text longer than ``segment_bytes`` gets its own segment. Documents are
    deduplicated with ``deduplicate_by_id``.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            text_slices(batches, segment_bytes), first_segment
        ):
            yield from _build_segment_batches(segment, batch.sort_by("doc_id"))

    writer = (
        select_texts(deduplicate_by_id(docs)).mapInArrow(index_partition, _INDEX).write
    )
    writer.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return open_ranked_index(docs.sparkSession, path)


def open_ranked_index(spark: SparkSession, path: str) -> "RankedIndex":
    """Load an index written by ``build_ranked_index``."""
    return RankedIndex(spark.read.schema(_INDEX).parquet(path))


@dataclass(frozen=True)
class RankedIndex:
    """An inverted index backed by a stored table of posting lists."""

    table: DataFrame

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        *,
        short_share: float = 0.125,
        block_size: int = 10_000,
    ) -> DataFrame:
        """Return the top ``k`` documents for the ``text`` of each ``item_id``, ranked from 1.

        Query terms are deduplicated. Only hits with a positive ``score`` are returned, so a null
        or wordless item, or an empty corpus, produces no rows. Ties are broken by ``doc_id``.
        Rows with the same id, including null, are merged into one query with all their terms.

        A posting list is short if it covers at most ``short_share`` of its segment's documents.
        A task processes about ``block_size`` items at a time. Neither setting affects the result.
        """
        term = col("term")
        totals = self.table.filter(term == _DIRECTORY).agg(
            F.sum("docs"), F.sum("total")
        )
        total_docs, total_terms = (total or 0 for total in totals.first())
        queries = stored(
            items.select("item_id", explode(extract_terms("text")).alias("term"))
            .groupBy("item_id")
            .agg(collect_set(term).alias("terms"))
            .withColumn("query", monotonically_increasing_id())
        )
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        query_terms = queries.select(
            "query",
            pmod(xxhash64("query"), lit(num_blocks)).alias("block"),
            explode(array_append("terms", _DIRECTORY)).alias("term"),
        )
        postings = prefilter_by_keys(self.table, query_terms, ["term"])
        idf = postings.groupBy(term).agg(
            scoring.weight(F.sum("docs"), total_docs).alias("weight")
        )
        by_term = query_terms.groupBy("block", term).agg(
            collect_list("query").alias("queries")
        )
        term_lookup = broadcast_if_small(
            stored(by_term.join(idf, "term")), query_terms.count()
        )

        def search_group(group: pa.Table) -> pa.Table:
            hits = _search_segment(
                group, k, scoring, total_docs, total_terms, short_share
            )
            return pa.Table.from_batches([hits])

        grouped_postings = postings.join(term_lookup, "term").groupBy(
            "segment", "block"
        )
        rank_window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        return (
            grouped_postings.applyInArrow(search_group, _HITS)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .join(queries, "query")
            .select("item_id", "rank", "doc_id", "score")
        )


class ScoredPostingList:
    """Per-document score contributions of one or more terms, with ``slots`` in ascending order."""

    def __init__(self, slots: np.ndarray, gains: np.ndarray) -> None:
        self.slots, self.gains = slots, gains

    @cached_property
    def cursor(self) -> tuple[int, list[int], list[int]]:
        """The score upper bound, the sentinel-terminated slots, and the score contributions."""
        return (
            int(self.gains.max(initial=0)),
            [*self.slots.tolist(), _END],
            self.gains.tolist(),
        )


def top_k_documents(
    posting_lists: Sequence[ScoredPostingList],
    size: int,
    k: int,
    max_short_length: float,
) -> list[tuple[int, int]]:
    """Return ``(score, slot)`` for the top ``k`` of ``size`` documents. Lower slots win ties."""
    accumulators = np.zeros(size, np.int64)
    long_lists = []
    for postings in posting_lists:
        if len(postings.slots) <= max_short_length:
            accumulators[postings.slots] += postings.gains
        else:
            long_lists.append(postings)
    threshold = max(1, int(np.partition(accumulators, -k)[-k])) if size >= k else 1
    max_remaining_score = sum(postings.cursor[0] for postings in long_lists)
    candidates = np.flatnonzero(accumulators >= max(1, threshold - max_remaining_score))
    long_lists.sort(key=lambda postings: postings.cursor[0])
    return _max_score_search(
        [*long_lists, ScoredPostingList(candidates, accumulators[candidates])],
        k,
        threshold,
    )


def _max_score_search(
    posting_lists: Sequence[ScoredPostingList], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` ``(score, slot)`` pairs using MaxScore pruning.

    The leading lists whose upper bounds sum to less than ``threshold`` are non-essential. They only
    seek to candidates from the essential lists, while a candidate can still reach the threshold.
    """
    upper_bounds, slots, gains = zip(*(postings.cursor for postings in posting_lists))
    cum_bounds = list(accumulate(upper_bounds))
    positions = [0] * len(posting_lists)
    heap = []
    while (first_essential := bisect_left(cum_bounds, threshold)) < len(posting_lists):
        essential = range(first_essential, len(posting_lists))
        slot, score = min(slots[i][positions[i]] for i in essential), 0
        if slot == _END:
            break
        for i in essential:
            if slots[i][positions[i]] == slot:
                score += gains[i][positions[i]]
                positions[i] += 1
        for i in reversed(range(first_essential)):
            if score + cum_bounds[i] < threshold:
                break
            positions[i] = bisect_left(slots[i], slot, positions[i])
            if slots[i][positions[i]] == slot:
                score += gains[i][positions[i]]
        if score >= threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -slot)
            )
            if len(heap) == k:
                threshold = heap[0][0] + 1
    return [(score, -neg_slot) for score, neg_slot in sorted(heap, reverse=True)]


def _build_segment_batches(
    segment: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    lengths, terms = [], []
    for batch in text_slices([docs]):
        words = find_words(pc.ascii_lower(batch["text"]))
        lengths.append(np.diff(words.offsets))
        terms.append(pc.dictionary_encode(words.strings()))
    lengths = np.concatenate(lengths)
    encoded = pa.chunked_array(terms).unify_dictionaries()
    if not lengths.any():
        return
    doc_ids = docs["doc_id"].to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    yield build_record_batch(
        _INDEX,
        segment=[segment],
        term=[_DIRECTORY],
        docs=[len(lengths)],
        total=[lengths.sum()],
        counts=[lengths.tolist()],
        doc_ids=[doc_ids],
    )
    keys = np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded.chunks], dtype=np.int64
    )
    keys <<= 32
    keys |= np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    keys.sort()
    key_offsets = run_offsets(keys)
    postings = keys[key_offsets[:-1]]
    term_offsets = run_offsets(postings >> 32)
    yield build_record_batch(
        _INDEX,
        segment=np.full(len(term_offsets) - 1, segment),
        term=encoded.chunks[-1].dictionary,
        docs=np.diff(term_offsets),
        slots=build_list_array(postings.astype(np.int32), term_offsets),
        counts=build_list_array(np.diff(key_offsets).astype(np.int32), term_offsets),
    )


def _search_segment(
    table: pa.Table,
    k: int,
    scoring: Bm25,
    total_docs: int,
    total_terms: int,
    short_share: float,
) -> pa.RecordBatch:
    """Return a segment's top ``k`` documents for each query with a term in that segment."""
    is_directory = pc.equal(table["term"], _DIRECTORY)
    directory, table = table.filter(is_directory), table.filter(pc.invert(is_directory))
    doc_ids, lengths = (
        directory[name][0].values.to_numpy() for name in ("doc_ids", "counts")
    )
    (slots, offsets), (counts, _), (queries, query_offsets) = (
        unpack_list_array(table[name].combine_chunks())
        for name in ("slots", "counts", "queries")
    )
    length_norms = scoring.damping(lengths, total_docs, total_terms)
    gains = scoring.share(counts.astype(np.int64), length_norms[slots])
    gains *= np.repeat(table["weight"].to_numpy(), np.diff(offsets))
    posting_lists = [
        ScoredPostingList(slots[start:end], gains[start:end])
        for start, end in pairwise(offsets)
    ]

    query_order, hits = np.argsort(queries), []
    queries, terms = (
        queries[query_order],
        offsets_to_row_indices(query_offsets)[query_order],
    )
    for start, end in pairwise(run_offsets(queries)):
        query_lists = [posting_lists[term] for term in terms[start:end]]
        top_hits = top_k_documents(
            query_lists, len(doc_ids), k, short_share * len(doc_ids)
        )
        hits += [(queries[start], doc_ids[slot], score) for score, slot in top_hits]
    query, doc_id, score = np.array(hits, np.int64).reshape(-1, 3).T
    return build_record_batch(_HITS, query=query, doc_id=doc_id, score=score)
