"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are processed longest first, and each is
assigned to the open sequence with the smallest remaining capacity that fits it. A segment tree over
the remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Each
packing step therefore places a whole run of pieces, and the steps are computed from the length
histogram, whose size is bounded by the capacity. Spark sorts and numbers the pieces, then looks up
the step for each one. The result equals a single best-fit pass over the entire corpus, with no loss
of packing efficiency at partition boundaries.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    transform,
)

from garoa.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from garoa.llm.corpus import (
    WorkerCachedTokenizer,
    build_record_batch,
    deduplicate_by_id,
    stored,
    text_slices,
    select_texts,
)
from garoa.llm.word_encoder import encoder_for
from garoa.operators.ordering import with_global_row_number
from garoa.schemas import BYTES, INT, LONG, build_schema

_PIECES_SCHEMA = build_schema(
    doc_id=LONG, piece=INT, start=LONG, length=LONG, ids=BYTES
)
_PLACEMENTS_SCHEMA = build_schema(doc_id=LONG, piece=INT, sequence_id=LONG, offset=LONG)
_PIECE_KEY = ["doc_id", "piece"]
# The segment tree, histogram and packing steps scale with the capacity, not the corpus size.
MAX_CAPACITY = 1 << 20


@dataclass(frozen=True)
class PackedCorpus:
    """A packed corpus. Token ids are little-endian unsigned 32-bit integers."""

    pieces: DataFrame
    """The ``start`` in the text, ``length`` and ``ids`` per ``doc_id`` and zero-based ``piece``."""

    places: DataFrame
    """The assigned ``sequence_id`` and the ``offset`` within it, per ``doc_id`` and ``piece``."""

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its ``length``, token ``ids`` and ordered ``parts``.

        Each part includes the ``offset`` where its document begins, for building attention masks.
        """
        sorted_pieces = sort_array(collect_list(struct("offset", *_PIECE_KEY, "ids")))
        parts = transform("placed", lambda piece: piece.dropFields("ids"))
        token_ids = aggregate("placed.ids", lit(b""), lambda acc, x: concat(acc, x))
        return (
            self.pieces.join(self.places, _PIECE_KEY)
            .groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), sorted_pieces.alias("placed"))
            .select(
                "sequence_id", "length", token_ids.alias("ids"), parts.alias("parts")
            )
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> PackedCorpus:
    """Tokenize full texts, append ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Longer documents are split into full-length pieces plus a remainder. A null or empty text is
    encoded as just ``end_id``. Length ties are broken by id, so the result does not depend on
    partitioning or row order. The input is deduplicated with ``deduplicate_by_id``, and an empty
    input produces no sequences.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    encoder = WorkerCachedTokenizer(
        docs.sparkSession, partial(encoder_for, end_id=end_id), tokenizer_path
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            yield _build_piece_batch(
                batch["doc_id"], *encoder.get().encode(batch["text"]), capacity
            )

    pieces = stored(
        select_texts(deduplicate_by_id(docs)).mapInArrow(
            tokenize_and_split, _PIECES_SCHEMA
        )
    )
    return PackedCorpus(pieces, place_pieces(pieces, capacity))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Compute ``PackedCorpus.places`` for pieces with a ``length`` from 1 to ``capacity``."""
    histogram = dict(pieces.groupBy("length").count().collect())
    steps = np.array(list(best_fit_steps(histogram, capacity)), np.int64)
    length, first_sequence, num_sequences, pieces_per_sequence, offset = steps.reshape(
        -1, len(PackingStep._fields)
    ).T
    step_offsets = lengths_to_offsets(num_sequences * pieces_per_sequence)

    def assign_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["position"].to_numpy() - 1
            step = np.searchsorted(step_offsets, rank, "right") - 1
            sequence_index, piece_index = np.divmod(
                rank - step_offsets[step], pieces_per_sequence[step]
            )
            yield build_record_batch(
                _PLACEMENTS_SCHEMA,
                doc_id=batch["doc_id"],
                piece=batch["piece"],
                sequence_id=first_sequence[step] + sequence_index,
                offset=offset[step] + piece_index * length[step],
            )

    longest_first = with_global_row_number(
        pieces.select(*_PIECE_KEY, "length"), [desc("length"), *_PIECE_KEY]
    )
    return longest_first.mapInArrow(assign_sequences, _PLACEMENTS_SCHEMA)


class PackingStep(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences.

    The step covers ``sequences`` sequences starting at id ``first``. Every one receives ``each``
    pieces of ``length`` tokens, starting at ``offset``.
    """

    length: int
    first: int
    sequences: int
    each: int
    offset: int


def best_fit_steps(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingStep]:
    """Yield the best-fit decreasing steps for a histogram of piece lengths, in placement order.

    The best-fit sequence only becomes a tighter fit after receiving a piece, so it is assigned as
    many as it can hold.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    open_sequences = OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(histogram.values())))
    for length, remaining_pieces in sorted(histogram.items(), reverse=True):
        while remaining_pieces:
            free_space, sequence_ids = open_sequences.take_tightest(length)
            pieces_per_sequence = min(free_space // length, remaining_pieces)
            assigned_ids = sequence_ids[: remaining_pieces // pieces_per_sequence]
            yield PackingStep(
                length,
                sequence_ids.start,
                len(assigned_ids),
                pieces_per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, sequence_ids[len(assigned_ids) :])
            open_sequences.add(free_space - pieces_per_sequence * length, assigned_ids)
            remaining_pieces -= pieces_per_sequence * len(assigned_ids)


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity.

    Leaf ``i`` of the segment tree holds ``i`` if any sequence has that remaining capacity, and 0
    otherwise. Each internal node holds the maximum of its two children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * 2 * self._leaves
        self._runs: dict[int, list[range]] = {}

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Register sequences that can each hold ``free_space`` more tokens."""
        if free_space and sequence_ids:
            self._runs.setdefault(free_space, []).append(sequence_ids)
            self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop an id range with the least free space that fits ``length``. One must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        if not self._runs[free_space]:
            self._set(free_space, 0)
        return free_space, sequence_ids

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_index = offsets_to_row_indices(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    boundaries = np.append(offsets[doc_index] + piece_index * capacity, len(token_ids))
    buffers = [
        None,
        pa.py_buffer(4 * boundaries),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return build_record_batch(
        _PIECES_SCHEMA,
        doc_id=doc_ids.take(doc_index),
        piece=piece_index,
        start=piece_index * capacity,
        length=np.diff(boundaries),
        ids=pa.Array.from_buffers(pa.large_binary(), len(doc_index), buffers),
    )
