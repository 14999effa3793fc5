"""Compact windows: one triple represents all subsequences of a text that share a min-hash.

In the Cartesian tree of a text's token hashes, the root is the minimum hash and its subtrees are
the tokens on either side. A node at ``centre`` whose subtree spans ``[left, right)`` is the min-hash
of every subsequence within that span that contains the centre. Only about ``2 n / width`` nodes
span ``width`` tokens or more (Peng, Wang and Deng, 2023), and only those are built.
"""

import numpy as np

from garoa.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return rows ``left``, ``centre`` and ``right`` for nodes spanning at least ``width`` tokens.

    Each row of ``hashes`` has its own tree, and all trees are built together, level by level. Among
    equal hashes, the leftmost is the ancestor. All tied minima are processed in a single step, so
    repetitive text does not produce a deep tree.
    """
    nodes = [np.empty((3, 0), np.int64)]
    left = offsets[:-1]
    right = offsets[1:]
    candidates = _find_local_minima(hashes, width)
    while (is_wide := right - left >= width).any():
        left, right = left[is_wide], right[is_wide]
        first, end = candidates.searchsorted([left, right])
        sizes = end - first
        starts = lengths_to_offsets(sizes)[:-1]
        positions = candidates[concat_ranges(first, sizes)]
        values = hashes.take(positions)
        min_indices = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, starts), sizes)
        )
        centre = positions[min_indices]
        subtree = np.searchsorted(starts, min_indices, "right") - 1

        tie_offsets = run_offsets(subtree)
        node_left = np.roll(centre, 1) + 1
        node_left[tie_offsets[:-1]] = left
        level = np.stack([node_left, centre, right[subtree]])
        nodes.append(level[:, level[2] - level[0] >= width])
        left = np.append(node_left, centre[tie_offsets[1:] - 1] + 1)
        right = np.append(centre, right)
    return np.concatenate(nodes, axis=1)


def _find_local_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return candidate node positions, each the minimum of a window of over ``width / 2`` hashes.

    Only the high bits are compared, which is faster and adds only a few false positives.
    """
    steps = [1 << power for power in range(width.bit_length() - 1)]
    high_bits = (hashes >> 48).astype(np.uint16)
    filtered = np.pad(high_bits, sum(steps))
    for ufunc in (np.minimum, np.maximum):
        for step in steps:
            filtered = ufunc(filtered[:-step], filtered[step:])
    return np.flatnonzero(filtered == high_bits)


def passage_ranges(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted window centres and the start ranges ``[low, high)`` of their shortest passages.

    Repetitive text produces a window for nearly every token, so adjacent windows are merged if
    all their passages contain the same min-hash at least twice.
    """
    windows = compact_windows(hashes, offsets, width)
    left, centre, right = windows[:, np.argsort(windows[1])]
    low = np.maximum(left, centre - width + 1)
    high = np.minimum(centre, right - width) + 1
    has_repeat = np.zeros(len(centre), bool)
    has_repeat[:-1] = (hashes[centre[1:]] == hashes[centre[:-1]]) & (
        centre[1:] < low[:-1] + width
    )
    group_starts = np.flatnonzero(~(has_repeat & np.roll(has_repeat, 1)))
    return (
        centre[group_starts],
        low[group_starts],
        np.maximum.reduceat(high, group_starts),
    )


def coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ``[start, end)`` intervals that cover each position below ``size``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the position of each value's previous occurrence, or -1 if there is none."""
    packed = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    positions = packed.astype(np.uint32)
    repeats = np.flatnonzero(np.diff(packed >> 32) == 0)
    prev_positions = np.full(len(values), -1)
    prev_positions[positions[repeats + 1]] = positions[repeats]
    return prev_positions
