"""Verify the excerpts in a block against earlier excerpts in the same block.

One source is enough to mark a word as a duplicate. Exact duplicates are marked first. Each excerpt
is then compared with progressively larger batches of candidates that share its tokens, stopping
once the remaining candidates combined could not cover another word. An upper bound, linear in the
number of shared tokens, prunes most candidates. Exact similarity is computed only for those that
may cover an additional word.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from garoa.llm.arrays import (
    bounded_slices,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from garoa.llm.compact_windows import coverage
from garoa.llm.corpus import build_record_batch
from garoa.llm.excerpts import PassageSettings
from garoa.llm.spans import find_furthest_ends, similar_spans, merge_intervals
from garoa.llm.words import find_words, lower_words, ngram_hashes
from garoa.schemas import INT, LONG, build_schema

PLACE = build_schema(first_word=INT, end_word=INT, first_byte=INT, end_byte=INT)
MATCH = build_schema(PLACE, source_id=LONG, source_first_word=INT, source_end_word=INT)

# Approximate number of shared tokens, across candidate pairs, to process per batch.
_SHARED_AT_ONCE = 1 << 19
_LOW = 0xFFFFFFFF


class ExcerptBlock:
    """Excerpts sorted by document and flattened into a single word array.

    A token's position is that of its first word. ``cut`` is a mask of the words that are already
    covered and need no further source.
    """

    def __init__(self, excerpts: pa.Table, settings: PassageSettings) -> None:
        sort_keys = [("doc_id", "ascending"), ("first_word", "ascending")]
        (self.rows,) = excerpts.sort_by(sort_keys).combine_chunks().to_batches()
        words = lower_words(self.rows["text"])
        self.settings = settings
        self._words = words.hashes()
        self.offsets = words.offsets
        self.row = offsets_to_row_indices(words.offsets)
        self.doc_id = self.rows["doc_id"].to_numpy()[self.row]
        self.cut = np.zeros(len(self.row), bool)

        self.places, codes, self.tokens = self._coded(settings.shingle_words)
        self.code = np.zeros(len(self.row), np.int64)
        self.code[self.places] = codes
        # A posting groups a token's occurrences in one excerpt. Sort by token, then position.
        self._uses = np.sort(codes << 32 | self.places)
        self._holdings = run_offsets(self._uses >> 32, self.row[self._uses & _LOW])
        self._held, self._first_use = np.divmod(
            self._uses[self._holdings[:-1]], 1 << 32
        )
        self._since_last_use = np.full(len(self.row), -1)
        self._since_last_use[self._uses & _LOW] = np.diff(self._uses, prepend=0)
        self._since_last_use[self._first_use] = 0
        self._is_new = self._since_last_use == 0
        self._new_before = lengths_to_offsets(self._is_new)

    def first_tokens(self) -> pa.ListArray:
        """Return each excerpt's tokens that appear in no earlier excerpt of the block."""
        positions = self._first_use[run_offsets(self._held)[:-1]]
        return build_list_array(self.tokens, np.searchsorted(positions, self.offsets))

    def find_matches(self) -> pa.ListArray:
        """Mark spans with a source in this block and return each excerpt's new ``MATCH`` rows."""
        spans = np.vstack([self._verbatim_spans(), *self._similar_spans()])
        start, end, source_start, source_end = spans[
            np.argsort(spans[:, 0], kind="stable")
        ].T
        shifts = self.rows["first_word"].to_numpy() - self.offsets[:-1]
        shift = shifts[self.row[start]]
        source_shift = shifts[self.row[source_start]]
        matches = build_record_batch(
            MATCH,
            first_word=start + shift,
            end_word=end + shift,
            first_byte=self.word_bytes[0][start],
            end_byte=self.word_bytes[1][end - 1],
            source_id=self.doc_id[source_start],
            source_first_word=source_start + source_shift,
            source_end_word=source_end + source_shift,
        )
        return build_list_array(
            matches.to_struct_array(), np.searchsorted(start, self.offsets)
        )

    @cached_property
    def word_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Document-relative byte offsets of the start of each word and of the following word."""
        words = find_words(self.rows["text"])
        base_offsets = self.rows["first_byte"].to_numpy()
        starts = words.starts + (base_offsets - words.text_starts)[self.row]
        ends = np.roll(starts, -1)
        ends[self.offsets[1:] - 1] = (
            base_offsets + pc.binary_length(self.rows["text"]).to_numpy()
        )
        return starts, ends

    def hopeful(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return slices of ``positions`` where a source with just those tokens could add coverage.

        To bridge two runs of shared tokens, a source needs unshared tokens: the shingle size minus
        one, minus the word overlap between the end of one run and the start of the next. Skipping
        a short run may be cheaper.
        """
        size, (gain, cost) = self.settings.shingle_words, self.settings.scores
        runs = run_offsets(positions - np.arange(len(positions)))[:-1]
        prev_ends = positions[runs - 1] + size
        run_starts = positions[runs]
        overlap = np.zeros(len(runs), np.int64)
        gap_costs = np.zeros(len(positions), np.int64)
        for count in range(1, size):
            steps = np.arange(count)[:, None]
            is_equal = (
                self._words[prev_ends - count + steps]
                == self._words[run_starts + steps]
            )
            overlap[is_equal.all(axis=0)] = count
        skip_costs = (gain + cost) * np.add.reduceat(
            self._is_new[positions], runs, dtype=np.int64
        )
        gap_costs[runs] = np.minimum(cost * (size - 1 - overlap), skip_costs)
        return self._gainful(positions, self.row[positions], np.cumsum(gap_costs))

    def _coded(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``size``-gram positions, their codes in first-seen order and the unique hashes."""
        hashes, offsets = ngram_hashes(self._words, self.offsets, size)
        return concat_ranges(self.offsets[:-1], np.diff(offsets)), *pd.factorize(
            hashes.view(np.int64)
        )

    def _gainful(
        self, positions: np.ndarray, group: np.ndarray, source_costs: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return slices of each group's shared tokens whose spans may be similar and add coverage.

        Set similarity counts each token once, so an unshared token is penalized only at its first
        occurrence, and a span is credited for shared tokens that also occur before its start.
        Because a span may end before a distant repeat, a second bound counts each such repeat at
        its own position.
        """
        settings, (gain, cost) = self.settings, self.settings.scores
        unshared_counts = (
            self._new_before[positions]
            - lengths_to_offsets(self._is_new[positions])[:-1]
        )
        costs = cost * unshared_counts + source_costs
        keys = group << 32 | positions
        repeat_gaps = self._since_last_use[positions]

        def find_last_similar(is_repeat: np.ndarray) -> np.ndarray:
            repeats = np.flatnonzero(is_repeat)
            score = gain * np.cumsum(~is_repeat) - costs
            credit_starts = keys.searchsorted(
                keys[repeats] - repeat_gaps[repeats], "right"
            )
            credit = ~is_repeat + coverage(credit_starts, repeats + 1, len(positions))
            return find_furthest_ends(group, score - gain * credit, score)

        last = find_last_similar(repeat_gaps > 0)
        uncovered_before = lengths_to_offsets(~self.cut)
        if (repeat_gaps > settings.width).any():
            last = np.minimum(
                last,
                find_last_similar((repeat_gaps > 0) & (repeat_gaps <= settings.width)),
            )
        adds_coverage = (
            uncovered_before[positions[last] + settings.shingle_words]
            > uncovered_before[positions]
        )
        first = np.flatnonzero(
            adds_coverage & (positions[last] - positions + 1 >= settings.width)
        )
        merged_idx, last = merge_intervals(first, last[first])
        return first[merged_idx], last + 1

    def _verbatim_spans(self) -> np.ndarray:
        """Mark exact duplicates and return (start, end, source start, source end) spans."""
        length = self.settings.passage_words
        uncovered_before = lengths_to_offsets(~self.cut)
        query_pos, codes, _ = self._coded(length)
        source_pos = query_pos[run_offsets(np.maximum.accumulate(codes))[codes]]
        is_new_match = (self.doc_id[source_pos] < self.doc_id[query_pos]) & (
            uncovered_before[query_pos + length] > uncovered_before[query_pos]
        )
        query_pos = query_pos[is_new_match]
        source_pos = source_pos[is_new_match]
        runs = run_offsets(
            query_pos - np.arange(len(query_pos)), source_pos - query_pos
        )
        query_pos = query_pos[runs[:-1]]
        source_pos = source_pos[runs[:-1]]
        lengths = np.diff(runs) + length - 1
        self.cut |= coverage(query_pos, query_pos + lengths, len(self.cut)) > 0
        # Repetitive text matches at every word. Of spans with nearby starts, the outer two suffice.
        bucket_offsets = run_offsets(query_pos // length)
        spans = np.column_stack(
            [query_pos, query_pos + lengths, source_pos, source_pos + lengths]
        )
        return spans[np.union1d(bucket_offsets[:-1], bucket_offsets[1:] - 1)]

    def _similar_spans(self) -> Iterator[tuple[int, int, int, int]]:
        """Mark and yield near-duplicate spans.

        A token's unchecked postings run from ``cursor`` up to ``stop``, its own document's first.
        """
        posting_rows = self.row[self._first_use]
        posting_ids = np.empty(len(self.row), np.int64)
        posting_ids[self._uses & _LOW] = offsets_to_row_indices(self._holdings)
        posting_offsets = run_offsets(self._held), run_offsets(
            self._held, self.doc_id[self._first_use]
        )
        # When a token repeats consecutively, only the first and last occurrences are needed.
        is_repeat = self._since_last_use == 1
        positions = self.places[~(is_repeat & np.roll(is_repeat, -1))[self.places]]
        cursor, stop = (
            starts[offsets_to_row_indices(starts)][posting_ids[positions]]
            for starts in posting_offsets
        )
        posting_keys = self._held << 32 | posting_rows
        step = 1
        while True:
            active = np.flatnonzero(cursor < stop)
            start, end = self.hopeful(positions[active])
            if not len(start):
                return
            active = active[concat_ranges(start, end - start)]
            positions, cursor, stop = positions[active], cursor[active], stop[active]

            # Take each excerpt's candidates in order until a token would exceed ``step`` postings.
            row_offsets = run_offsets(self.row[positions])
            lookahead = (
                cursor
                + np.clip(_SHARED_AT_ONCE // np.diff(row_offsets), 1, step)[
                    offsets_to_row_indices(row_offsets)
                ]
            )
            row_limit = np.where(
                lookahead < stop,
                posting_rows[np.minimum(lookahead, stop)],
                len(self.rows),
            )
            row_limit = np.minimum.reduceat(row_limit, row_offsets[:-1])[
                offsets_to_row_indices(row_offsets)
            ]
            counts = (
                np.minimum(
                    posting_keys.searchsorted(self.code[positions] << 32 | row_limit),
                    stop,
                )
                - cursor
            )
            for chunk in bounded_slices(
                np.add.reduceat(counts, row_offsets[:-1]), _SHARED_AT_ONCE
            ):
                chunk = slice(row_offsets[chunk.start], row_offsets[chunk.stop])
                yield from self._meet(
                    positions[chunk].repeat(counts[chunk]),
                    concat_ranges(cursor[chunk], counts[chunk]),
                )
            cursor = cursor + counts
            step = min(4 * step, len(self.rows))

    def _meet(
        self, query_pos: np.ndarray, posting_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify excerpt pairs, given query token positions and their postings in the source."""
        settings = self.settings
        source_rows = self.row[self._first_use[posting_ids]]
        order = np.argsort(source_rows << 32 | query_pos)
        pair_ids = offsets_to_row_indices(
            run_offsets(source_rows[order], self.row[query_pos[order]])
        )
        # The query-side bound alone prunes most pairs. The remaining slices are aligned separately.
        start, end = self._gainful(query_pos[order], pair_ids, 0)
        order = order[concat_ranges(start, end - start)]
        pair_offsets = lengths_to_offsets(end - start)
        query_pos = query_pos[order]
        posting_ids = posting_ids[order]
        pair_ids = offsets_to_row_indices(pair_offsets)

        source_pos = self._aligned(query_pos, posting_ids, pair_offsets)
        shared_keys = np.sort(pair_ids << 32 | self._first_use[posting_ids])
        shared_before = np.searchsorted(
            shared_keys[run_offsets(shared_keys)[:-1]], pair_ids << 32 | source_pos
        )
        source_costs = settings.scores[1] * (
            self._new_before[source_pos] - shared_before
        )
        start, end = self._gainful(query_pos, pair_ids, source_costs)

        word_starts = query_pos[start]
        word_ends = query_pos[end - 1] + settings.shingle_words
        for i in np.argsort(word_starts - word_ends, kind="stable"):
            if not self.cut[word_starts[i] : word_ends[i]].all():
                candidate = slice(start[i], end[i])
                yield from self._verify(query_pos[candidate], source_pos[candidate])

    def _aligned(
        self, query_pos: np.ndarray, posting_ids: np.ndarray, pair_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's source position that best aligns with the nearest unique match."""
        source_pos = self._first_use[posting_ids]
        pair_ids = offsets_to_row_indices(pair_offsets)
        first = self._holdings[posting_ids]
        last = self._holdings[posting_ids + 1] - 1
        anchors = np.flatnonzero((first == last) & self._is_new[query_pos])
        ambiguous = np.flatnonzero(first < last)
        next_idx = np.searchsorted(anchors, ambiguous)
        neighbors = np.append(anchors, 0)[[next_idx - 1, next_idx]]
        candidates = np.vstack([neighbors, pair_offsets[pair_ids[ambiguous]]])
        distances = np.where(
            pair_ids[neighbors] == pair_ids[ambiguous],
            abs(query_pos[neighbors] - query_pos[ambiguous]),
            _LOW + 1,
        )
        anchor = (
            np.vstack([distances, np.full(len(ambiguous), _LOW)])
            .argmin(axis=0)
            .choose(candidates)
        )

        expected = (
            (self.code[query_pos[ambiguous]] << 32)
            + query_pos[ambiguous]
            + source_pos[anchor]
            - query_pos[anchor]
        )
        next_idx = np.searchsorted(self._uses, expected)
        occurrences = self._uses[
            np.clip([next_idx - 1, next_idx], first[ambiguous], last[ambiguous])
        ]
        source_pos[ambiguous] = (
            abs(occurrences - expected).argmin(axis=0).choose(occurrences) & _LOW
        )
        return source_pos

    def _verify(
        self, query_pos: np.ndarray, source_pos: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Mark and yield spans between these shared tokens that meet the set similarity threshold."""
        settings = self.settings
        query_start = query_pos[0]
        source_start = source_pos.min()
        offsets = run_offsets(
            query_pos - np.arange(len(query_pos)), source_pos - query_pos
        )
        runs = np.stack(
            [
                query_pos[offsets[:-1]] - query_start,
                source_pos[offsets[:-1]] - source_start,
                np.diff(offsets),
            ]
        )
        sequences = (
            self.code[query_start : query_pos[-1] + 1],
            self.code[source_start : source_pos.max() + 1],
        )
        tail_words = settings.shingle_words - 1
        for span in similar_spans(*sequences, runs, settings.width, settings.threshold):
            start, end, *source_span = np.add(
                span,
                [
                    query_start,
                    query_start + tail_words,
                    source_start,
                    source_start + tail_words,
                ],
            )
            if not self.cut[start:end].all():
                self.cut[start:end] = True
                yield start, end, *source_span
