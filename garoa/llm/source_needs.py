"""Necessary conditions on a part's sources, used to prune blocks with no qualifying excerpt.

A similar span starts and ends with a shared token, and most of its distinct tokens are shared.
When two common lines are a few words apart, many blocks contain all their tokens, but a single
excerpt rarely does.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from garoa.llm.arrays import (
    bounded_slices,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from garoa.llm.compact_windows import find_previous_occurrences
from garoa.llm.excerpts import PassageSettings
from garoa.llm.words import lower_words, ngram_hashes

_OPENS, _CLOSES = 1, 2
# Number of spans of a part, or probes of candidate pairs, processed per batch.
_BATCH_SIZE = 1 << 20
# Enumerating more spans than this for one part costs more than the pruning saves.
_MAX_SPANS = 1 << 28


class SourceRequirements(NamedTuple):
    """A source must contain a span-start probe, a span-end probe, and ``least`` probes in total.

    If a part has too many spans to enumerate, ``least`` is 0 and matching any probe is enough.
    """

    probes: np.ndarray
    roles: np.ndarray
    least: int


def compute_source_requirements(
    tokens: np.ndarray,
    is_shared: np.ndarray,
    is_removed: np.ndarray,
    settings: PassageSettings,
) -> SourceRequirements | None:
    """Return a part's requirements, or ``None`` if no match on its shared tokens removes a word."""
    shared_pos, (gain, cost) = np.flatnonzero(is_shared), settings.scores
    probes, probe_idx = np.unique(tokens[shared_pos], return_inverse=True)
    roles = np.zeros(len(probes), np.int32)
    if len(shared_pos) * len(tokens) > _MAX_SPANS:
        return SourceRequirements(probes, roles, 0)

    cum_retained = lengths_to_offsets(~is_removed)
    prev_pos = find_previous_occurrences(tokens)
    sizes = []
    for batch in bounded_slices(np.full(len(shared_pos), len(tokens)), _BATCH_SIZE):
        start = shared_pos[batch, None]
        is_first = (prev_pos < start) & (start <= np.arange(len(tokens)))
        num_distinct = np.cumsum(is_first, axis=1, dtype=np.int32)[:, shared_pos]
        num_shared = np.cumsum(is_first[:, shared_pos], axis=1, dtype=np.int32)
        span_mask = (shared_pos >= start + settings.width - 1) & (
            gain * num_shared >= cost * (num_distinct - num_shared)
        )
        span_mask &= (
            cum_retained[shared_pos + settings.shingle_words] > cum_retained[start]
        )
        if span_mask.any():
            roles[probe_idx[batch][span_mask.any(axis=1)]] |= _OPENS
            roles[probe_idx[span_mask.any(axis=0)]] |= _CLOSES
            sizes.append(int(num_distinct[span_mask].min()))
    return (
        SourceRequirements(probes, roles, -(-cost * min(sizes) // (gain + cost)))
        if sizes
        else None
    )


def hash_tokens(texts: pa.Array, settings: PassageSettings) -> pa.ListArray:
    """Return the token (word shingle) hashes of each text."""
    words = lower_words(texts)
    tokens, offsets = ngram_hashes(
        words.hashes(), words.offsets, settings.shingle_words
    )
    return build_list_array(tokens.view(np.int64), offsets)


def has_eligible_source(
    parts: pa.Table, sources: pa.Table, settings: PassageSettings
) -> np.ndarray:
    """Flag parts whose requirements are met by an earlier document's excerpt in ``sources``."""
    tokens = hash_tokens(sources["text"].combine_chunks(), settings)
    has_source = np.zeros(len(parts), bool)
    for part_idx, _ in find_eligible_pairs(
        parts, sources.append_column("tokens", tokens)
    ):
        has_source[part_idx] = True
    return has_source


def find_eligible_pairs(
    parts: pa.Table, sources: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices pairing each part with the qualifying excerpts of earlier documents.

    ``sources`` must have ``doc_id`` and ``tokens`` columns. Each token has a bitmap of the sources
    containing it, so sources are checked for both a start and an end probe 64 at a time. Probe
    matches are only counted for the sources that pass this check.
    """
    probes, probe_offsets = unpack_list_array(parts["probes"].combine_chunks())
    roles, _ = unpack_list_array(parts["roles"].combine_chunks())
    min_matches, part_doc_ids, source_doc_ids = (
        column.to_numpy()
        for column in (parts["least"], parts["doc_id"], sources["doc_id"])
    )
    (probe_codes, unique_probes), sizes = pd.factorize(probes), np.diff(probe_offsets)
    roles = np.where(min_matches.repeat(sizes) == 0, _OPENS | _CLOSES, roles)
    endpoint_sets = [
        _distinct_endpoint_sets(probe_codes, probe_offsets, roles & role > 0)
        for role in (_OPENS, _CLOSES)
    ]
    tokens, token_offsets = unpack_list_array(sources["tokens"].combine_chunks())
    token_codes = pd.Index(unique_probes).get_indexer(tokens)
    token_rows = offsets_to_row_indices(token_offsets)
    token_codes, token_rows = (
        token_codes[token_codes >= 0],
        token_rows[token_codes >= 0],
    )

    chunk_size = 64 * max(1, _BATCH_SIZE // max(len(probe_codes), 1))
    for chunk_start in range(0, len(source_doc_ids), chunk_size):
        chunk = slice(*token_rows.searchsorted([chunk_start, chunk_start + chunk_size]))
        word, bit = np.divmod(token_rows[chunk] - chunk_start, 64)
        bitmaps = np.zeros((len(unique_probes), word.max(initial=0) + 1), "<u8")
        np.bitwise_or.at(
            bitmaps, (token_codes[chunk], word), np.uint64(1) << bit.astype(np.uint64)
        )
        start_bits, end_bits = (
            np.bitwise_or.reduceat(bitmaps[codes], starts)[set_ids]
            for codes, starts, set_ids in endpoint_sets
        )
        candidate_bits = start_bits & end_bits
        nonzero_words = np.argwhere(candidate_bits)
        for batch in bounded_slices(8 * sizes[nonzero_words[:, 0]], _BATCH_SIZE):
            part_idx, word = nonzero_words[batch].T
            flags = np.unpackbits(
                candidate_bits[part_idx, word].view(np.uint8), bitorder="little"
            )
            row, bit = np.divmod(np.flatnonzero(flags), 64)
            part_idx = part_idx[row]
            source_idx = 64 * word[row] + bit
            part_idx, source_idx = np.compress(
                source_doc_ids[chunk_start + source_idx] < part_doc_ids[part_idx],
                [part_idx, source_idx],
                axis=1,
            )
            pair_codes = probe_codes[
                concat_ranges(probe_offsets[part_idx], sizes[part_idx])
            ]
            pair_idx = offsets_to_row_indices(lengths_to_offsets(sizes[part_idx]))
            has_probe = bitmaps[pair_codes, source_idx[pair_idx] >> 6] >> (
                source_idx[pair_idx] & 63
            ).astype(np.uint64) & np.uint64(1)
            is_eligible = (
                np.bincount(pair_idx[has_probe > 0], minlength=len(part_idx))
                >= min_matches[part_idx]
            )
            yield part_idx[is_eligible], chunk_start + source_idx[is_eligible]


def _distinct_endpoint_sets(
    probe_codes: np.ndarray, probe_offsets: np.ndarray, is_endpoint: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened distinct endpoint sets, their start offsets, and each part's set id."""
    endpoints = probe_codes[is_endpoint]
    offsets = lengths_to_offsets(is_endpoint)[probe_offsets]
    packed = np.array(
        [codes.tobytes() for codes in np.split(endpoints, offsets[1:-1])], object
    )
    set_ids, _ = pd.factorize(packed)
    first_idx = np.unique(set_ids, return_index=True)[1]
    sizes = np.diff(offsets)[first_idx]
    return (
        endpoints[concat_ranges(offsets[first_idx], sizes)],
        lengths_to_offsets(sizes)[:-1],
        set_ids,
    )
