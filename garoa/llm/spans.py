"""Find long near-duplicate spans between two texts by chaining shared token runs across edits.

A long span can be similar even when the short passages around an edit are not, and insertions and
deletions shift the alignment between the texts. Each span is therefore compared as a whole.
"""

from collections.abc import Iterator

import numpy as np

from garoa.llm.compact_windows import find_previous_occurrences


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted intervals that overlap or touch, returning each group's first index and end."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_group_start)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def find_furthest_ends(
    group_ids: np.ndarray, score_before: np.ndarray, score_after: np.ndarray
) -> np.ndarray:
    """For each item, return the last index in its group reachable with no net loss of score.

    ``group_ids`` must be ascending. The score arrays hold the running score around each item.
    """
    group_offsets = group_ids << 40
    suffix_max = np.maximum.accumulate((score_after - group_offsets)[::-1])
    return (
        len(group_ids) - 1 - np.searchsorted(suffix_max, score_before - group_offsets)
    )


def similar_spans(
    tokens: np.ndarray,
    src_tokens: np.ndarray,
    runs: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the maximal spans of ``tokens`` that are similar to a span of ``src_tokens``.

    ``runs`` has three rows: start in ``tokens`` (sorted), start in ``src_tokens``, and length.
    A span extends from a run's start to a run's end, has at least ``min_length`` tokens, and has a
    token-set Jaccard similarity of at least ``threshold``.
    Each span is yielded as ``(start, end, src_start, src_end)``.
    """
    (start, src_start), (end, src_end) = runs[:2, 0], runs[:2, -1] + runs[2, -1]
    token_set = set(tokens[start:end].tolist())
    src_set = set(src_tokens[src_start:src_end].tolist())
    overlap = len(token_set & src_set)
    if (
        end - start >= min_length
        and overlap / (len(token_set) + len(src_set) - overlap) >= threshold
    ):
        yield start, end, src_start, src_end
        return
    # When consecutive repeats match the same source token, all their endpoints give the same
    # token sets, so only the outermost are needed.
    starts = _outermost_pairs(runs[:2], -1)
    ends = np.array(_outermost_pairs(runs[:2] + runs[2], 1)).T
    prev_pos = find_previous_occurrences(tokens)
    src_prev_pos = find_previous_occurrences(src_tokens)
    covered_end = 0
    for start, src_start in starts:
        if (min_end := max(start + min_length, covered_end + 1)) > len(tokens):
            break
        # Find each token's first occurrence on both sides, then apply the Jaccard size filter:
        # the span's token set cannot be much larger than the source's.
        first_pos = start + np.flatnonzero(prev_pos[start:] < start)
        src_first_pos = src_start + np.flatnonzero(src_prev_pos[src_start:] < src_start)
        max_size = int(len(src_first_pos) / threshold) + 1
        first_pos, max_end = first_pos[:max_size], (
            first_pos[max_size] if max_size < len(first_pos) else len(tokens)
        )
        is_valid_end = (
            (ends[0] >= min_end) & (ends[0] <= max_end) & (ends[1] > src_start)
        )
        if not is_valid_end.any():
            continue
        end, src_end = ends[:, is_valid_end]
        _, idx, src_idx = np.intersect1d(
            tokens[first_pos], src_tokens[src_first_pos], True, True
        )
        shared_pos = first_pos[idx]
        src_shared_pos = src_first_pos[src_idx]
        size_sum = first_pos.searchsorted(end) + src_first_pos.searchsorted(src_end)
        max_overlap = np.minimum(
            np.sort(shared_pos).searchsorted(end),
            np.sort(src_shared_pos).searchsorted(src_end),
        )
        candidates = np.flatnonzero(max_overlap / (size_sum - max_overlap) >= threshold)
        for i in candidates[np.argsort(-end[candidates])]:
            overlap = np.count_nonzero(
                (shared_pos < end[i]) & (src_shared_pos < src_end[i])
            )
            if overlap / (size_sum[i] - overlap) >= threshold:
                covered_end = end[i]
                yield start, covered_end, src_start, src_end[i]
                break


def _outermost_pairs(positions: np.ndarray, step: int) -> list[tuple[int, int]]:
    """Return distinct ``(pos, src_pos)`` pairs with no neighbour at ``(pos + step, src_pos)``."""
    pairs = dict.fromkeys(zip(*positions.tolist()))
    return [
        (pos, src_pos) for pos, src_pos in pairs if (pos + step, src_pos) not in pairs
    ]
