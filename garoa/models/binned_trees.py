"""Histogram-based random forest and gradient-boosted tree training for large tables.

MLlib keeps objects for every training row, plus a per-tree counter in a forest, which exhausts
executor memory and then disk. This module stores rows as blocks of one-byte bin indices instead.
One job per tree level aggregates row counts and target sums per bin, and splits are selected from
those histograms using MLlib's rules. The sums are integers and bootstrap sampling is derived from
each row's fingerprint, so models are independent of storage layout and cluster size.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from garoa.session import materialize

# A row's node index within a level must fit in one byte.
MAX_DEPTH = 8
# Bins per feature and approximate sample size for the quantile bin edges, matching MLlib.
BINS, _EDGE_ROWS = 32, 10_000

# Sentinel (feature, cut) for a leaf. No bin index exceeds this cut.
_NO_SPLIT = -1, BINS - 1
_BLOCK_ROWS = 1 << 16
# Masking costs one pass over the block per node. Above this node count, sorting is cheaper.
_MASKED_NODES = 8
_TASK_ROWS = 16_000_000
# Number of boosting iterations between updates of the cached margins.
_PENDING_TREES = 8
# Number of the previous tree's best root splits used to speculate on the next tree's root split.
_LIKELY_ROOTS = 4
# Quantisation step. Residuals lie in [-4, 4] and are summed as integer steps offset from -4.
_STEP = 2.0**-17
# Packing multipliers: one double holds the exact target sum (low bits) and row count (high bits).
_BOOSTING_UNIT, _FOREST_UNIT = 2.0**37, 2.0**26
# Maximum total size of task results to reduce on the driver. Larger results use treeReduce.
_DIRECT_BYTES = 32 << 20


class Level(NamedTuple):
    """The nodes at one depth. Bins up to ``cut`` go left; a leaf's ``feature`` is -1."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray

    @property
    def splits(self) -> Iterator[tuple[int, int]]:
        return zip(self.feature.tolist(), self.cut.tolist())


@dataclass
class Tree:
    """A tree stored by level, with per-node row counts (``rows``) and target sums (``totals``).

    Node ``n`` has children ``2 n`` and ``2 n + 1``. Rows in a leaf pass to the left child.
    ``likely_roots`` are speculative root splits and ``best_roots`` are the highest-gain root
    splits, both as (feature, cut) pairs.
    """

    weight: float = 1.0
    levels: list[Level] = field(default_factory=list)
    rows: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)
    likely_roots: list[tuple[int, int]] = field(default_factory=list)
    best_roots: list[tuple[int, int]] = field(default_factory=list)

    @property
    def width(self) -> int:
        return 1 << len(self.levels)

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index in the last level."""
        node = np.zeros(bins.shape[1], np.uint8)
        for level in self.levels:
            goes_right = np.zeros(len(node), bool)
            for node_idx, (feature, cut) in enumerate(level.splits):
                if feature >= 0:
                    goes_right |= (node == node_idx) & (bins[feature] > cut)
            node = node + node + goes_right.view(np.uint8)
        return node

    def nodes_from_bits(
        self, bitmaps: Mapping[tuple[int, int], np.ndarray]
    ) -> np.ndarray:
        """Compute :meth:`nodes` from packed split bitmaps, eight rows at a time."""
        node_masks = ~bitmaps[_NO_SPLIT][None]
        node = np.zeros(8 * node_masks.size, np.uint8)
        for level in self.levels:
            child_masks = np.empty((len(node_masks), 2, node_masks.shape[1]), np.uint8)
            for node_idx, split in enumerate(level.splits):
                np.bitwise_and(
                    node_masks[node_idx], bitmaps[split], child_masks[node_idx, 1]
                )
            np.bitwise_xor(node_masks, child_masks[:, 1], child_masks[:, 0])
            node_masks = child_masks.reshape(2 * len(child_masks), -1)
            node += node
            node += np.unpackbits(np.bitwise_or.reduce(child_masks[:, 1]))
        return node

    def smaller_siblings(self) -> np.ndarray:
        """Return the index of the node with fewer rows in each sibling pair of the last level."""
        return np.arange(0, self.width, 2) + self.rows[-1].reshape(-1, 2).argmin(axis=1)

    def predict(self, bitmaps: Mapping[tuple[int, int], np.ndarray]) -> np.ndarray:
        """Return the mean target of each row's leaf times the tree weight, given split bitmaps."""
        leaf_values = self.weight * self.totals[-1] / np.maximum(self.rows[-1], 1)
        return _take_unchecked(
            leaf_values.astype(np.float32), self.nodes_from_bits(bitmaps)
        )

    def grow(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        features: np.ndarray,
        least: int,
        max_depth: int,
    ) -> None:
        """Add a level using the splits that maximise variance reduction.

        ``counts`` and ``totals`` are indexed by node, candidate feature and bin. ``least`` is the
        minimum row count per child.
        """
        left_count = counts.cumsum(axis=2)
        left_total = totals.cumsum(axis=2)
        count = left_count[:, :1, -1:]
        total = left_total[:, :1, -1:]
        if not self.levels:
            self.rows, self.totals = [count.ravel()], [total.ravel()]
        if len(self.levels) == max_depth:
            return
        right_count = count - left_count
        right_total = total - left_total
        mean_diff = left_total / np.maximum(left_count, 1) - right_total / np.maximum(
            right_count, 1
        )
        gains = (
            (left_count / np.maximum(count, 1))
            * (right_count / np.maximum(count, 1))
            * mean_diff**2
        )
        gains = np.where(
            np.minimum(left_count, right_count) >= least, gains, 0
        ).reshape(self.width, -1)
        node, (candidate, cut) = np.arange(self.width), np.divmod(
            gains.argmax(axis=1), BINS
        )
        should_split = gains.max(axis=1) > 0
        if self.levels:
            should_split &= (self.levels[-1].feature >= 0).repeat(2)
        else:
            top_splits = np.argsort(-gains[0], kind="stable")[:_LIKELY_ROOTS].tolist()
            self.best_roots = [
                (features[0, i // BINS].item(), i % BINS) for i in top_splits
            ]
        cut = np.where(should_split, cut, BINS - 1)
        feature = np.where(should_split, features[node, candidate], -1)
        self.levels.append(Level(feature, cut, gains.max(axis=1)))
        for stats, sides in (
            (self.rows, (left_count, right_count)),
            (self.totals, (left_total, right_total)),
        ):
            stats.append(
                np.column_stack([side[node, candidate, cut] for side in sides]).ravel()
            )


class _Block(NamedTuple):
    """Binned rows. ``state`` holds row fingerprints (forest) or per-model margins (boosting)."""

    bins: np.ndarray
    labels: np.ndarray
    state: np.ndarray


def compute_bin_edges(examples: DataFrame, row_count: int) -> list[np.ndarray]:
    """Return each feature's bin edges. Expects columns in order: fingerprint, label, features."""
    sampled_df = examples.filter(
        pmod("fingerprint", lit(max(row_count // _EDGE_ROWS, 1))) == 0
    )
    sample = sampled_df.orderBy("fingerprint").limit(2 * _EDGE_ROWS).toArrow()
    return [_compute_feature_edges(column.to_numpy()) for column in sample.columns[2:]]


def _compute_feature_edges(sample: np.ndarray) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    stride = len(sample) / BINS
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    for i in range(len(midpoints)):
        target = stride * (len(edge_indices) + 1)
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            edge_indices.append(i)
    return midpoints[edge_indices[: BINS - 1]]


def grow_forest(
    examples: DataFrame,
    row_count: int,
    edges: Sequence[np.ndarray],
    settings: Mapping,
    seed: int,
) -> list[Tree]:
    """Train trees on Poisson bootstraps, sampling ``sqrt(n)`` of the ``n`` features per node."""
    rng = np.random.default_rng(seed)
    max_depth = settings["maxDepth"]
    trees = [Tree() for _ in range(settings["numTrees"])]
    salts = rng.integers(0, 1 << 64, len(trees), np.uint64) | np.uint64(1)
    blocks = _build_blocks(examples, row_count, edges, 0)
    try:
        for level in range(max(max_depth, 1)):
            permutations = rng.random((len(trees), 1 << level, len(edges))).argsort(
                axis=2
            )
            features = np.sort(
                permutations[:, :, : math.ceil(math.sqrt(len(edges)))], axis=2
            )
            histograms = _add_up(
                blocks,
                partial(_forest_histograms, trees, salts, features),
                features.size,
            )
            for tree, (counts, rain_counts), candidates in zip(
                trees, histograms, features
            ):
                tree.grow(
                    counts,
                    rain_counts,
                    candidates,
                    settings["minInstancesPerNode"],
                    max_depth,
                )
    finally:
        blocks.unpersist()
    return trees


def grow_boosted(
    examples: DataFrame,
    row_count: int,
    edges: Sequence[np.ndarray],
    variants: Sequence[Mapping],
) -> list[list[Tree]]:
    """Train one log-loss boosted ensemble per variant, sharing every pass over the data."""
    models, num_applied = [[] for _ in variants], 0
    blocks = _build_blocks(examples, row_count, edges, len(variants))
    try:
        for iteration in range(max(settings["maxIter"] for settings in variants)):
            pending_trees = [trees[num_applied:] for trees in models]
            if iteration - num_applied == _PENDING_TREES:
                stale_blocks, blocks = blocks, _cache_blocks(
                    blocks.map(partial(_update_margins, pending_trees))
                )
                blocks.count()
                stale_blocks.unpersist()
                num_applied, pending_trees = iteration, [[] for _ in variants]
            active_trees = {
                i: Tree(settings["stepSize"] if iteration else 1.0)
                for i, settings in enumerate(variants)
                if iteration < settings["maxIter"]
            }
            for i, tree in active_trees.items():
                tree.likely_roots = models[i][-1].best_roots if iteration else []
                models[i].append(tree)
            parent_hists = {}
            while active_trees:
                histogram_fn = partial(
                    _boosting_histograms, active_trees, pending_trees, not iteration
                )
                histograms = _add_up(
                    blocks,
                    histogram_fn,
                    len(edges)
                    * sum(map(_count_histogram_groups, active_trees.values())),
                )
                for (i, tree), group_hists in zip([*active_trees.items()], histograms):
                    parent_hists[i] = _grow_boosted_level(
                        tree, group_hists, parent_hists.get(i), variants[i]["maxDepth"]
                    )
                    if len(tree.levels) == variants[i]["maxDepth"]:
                        del active_trees[i]
    finally:
        blocks.unpersist()
    return models


def _build_blocks(
    examples: DataFrame, row_count: int, edges: Sequence[np.ndarray], num_margins: int
) -> RDD:
    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches):
            fingerprints, labels, *values = (
                column.to_numpy() for column in table.columns
            )
            bins = [
                feature_edges.searchsorted(column)
                for feature_edges, column in zip(edges, values)
            ]
            data = np.array([labels, *bins], np.uint8).tobytes()
            yield pa.record_batch(
                {
                    "data": [data],
                    "fingerprints": [b"" if num_margins else fingerprints.tobytes()],
                }
            )

    def unpack_block(row) -> _Block:
        data = np.frombuffer(row.data, np.uint8).reshape(len(edges) + 1, -1)
        if num_margins:
            return _Block(
                data[1:], data[0], np.zeros((num_margins, data.shape[1]), np.float32)
            )
        return _Block(data[1:], data[0], np.frombuffer(row.fingerprints, np.uint64))

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(row_count / (parallelism * _TASK_ROWS))
    packed = examples.mapInArrow(pack_blocks, "data binary, fingerprints binary")
    # Materialize the blocks once so that a retried task reads exactly the same data.
    return _cache_blocks(
        materialize(packed.repartition(num_partitions)).rdd.map(unpack_block)
    )


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= _BLOCK_ROWS:
            yield table[:_BLOCK_ROWS]
            table = table[_BLOCK_ROWS:]
        buffered = table.to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _cache_blocks(blocks: RDD) -> RDD:
    """Cache blocks deserialized to avoid decompressing them in each of hundreds of passes."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _add_up(
    blocks: RDD, histogram_fn: Callable[[_Block], list], num_histograms: int
) -> list[np.ndarray]:
    def merge_histograms(left: list, right: list) -> list:
        return [a + b for a, b in zip(left, right)]

    if 16 * BINS * num_histograms * blocks.getNumPartitions() <= _DIRECT_BYTES:
        return blocks.map(histogram_fn).reduce(merge_histograms)
    return blocks.map(histogram_fn).treeReduce(merge_histograms)


def _forest_histograms(
    trees: Sequence[Tree], salts: np.ndarray, features: np.ndarray, block: _Block
) -> list[np.ndarray]:
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = poisson_cdf.searchsorted(
        (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    targets = block.labels + _FOREST_UNIT
    histograms = []
    bitmaps = _split_bitmaps(block.bins, trees)
    for tree, salt, candidates in zip(trees, salts, features):
        hashes = block.state * salt
        hashes >>= np.uint64(48)
        sample_counts = _take_unchecked(poisson_lookup, hashes.view(np.int64))
        node = tree.nodes_from_bits(bitmaps)[: len(sample_counts)]
        histogram_fn = (
            _masked_histograms if tree.width <= _MASKED_NODES else _sorted_histograms
        )
        histograms.append(
            _unpack_histograms(
                histogram_fn(block.bins, node, targets * sample_counts, candidates),
                _FOREST_UNIT,
            )
        )
    return histograms


def _split_bitmaps(
    bins: np.ndarray, trees: Sequence[Tree]
) -> dict[tuple[int, int], np.ndarray]:
    """Map each distinct (feature, cut) split in ``trees`` to a bitmap of the rows above the cut."""
    splits = {_NO_SPLIT}.union(
        *(level.splits for tree in trees for level in tree.levels)
    )
    return {(feature, cut): np.packbits(bins[feature] > cut) for feature, cut in splits}


def _masked_histograms(
    bins: np.ndarray, node: np.ndarray, weights: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Sum weights by node, candidate feature and bin, selecting each node's rows with a bitmask."""
    candidate_bins = np.zeros((candidates.shape[1], len(node)), np.uint8)
    for node_idx, features in enumerate(candidates.tolist()):
        node_mask = -(node == node_idx).view(np.uint8)
        for out, feature in zip(candidate_bins, features):
            out |= bins[feature] & node_mask
    return _paired_histograms(candidate_bins, node, weights, len(candidates))


def _sorted_histograms(
    bins: np.ndarray, node: np.ndarray, weights: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Like :func:`_masked_histograms`, but sort sampled rows by node. Faster with many nodes."""
    # Out-of-bag rows get the maximum node index so that they sort last.
    node = node | -(weights == 0).view(np.uint8)
    node_ids = np.arange(len(candidates), dtype=np.uint8)
    order = node.argsort(kind="stable")
    end_offsets = node.searchsorted(node_ids, "right", order).tolist()
    sampled_indices = order[: end_offsets[-1]]
    columns = list(bins)
    candidate_bins = np.empty((candidates.shape[1], len(sampled_indices)), np.uint8)
    for start, end, features in zip(
        [0, *end_offsets], end_offsets, candidates.tolist()
    ):
        row_indices = sampled_indices[start:end]
        for out, feature in zip(candidate_bins[:, start:end], features):
            _take_unchecked(columns[feature], row_indices, out)
    node = node_ids.repeat(np.diff([0, *end_offsets]))
    return _paired_histograms(
        candidate_bins, node, _take_unchecked(weights, sampled_indices), len(node_ids)
    )


def _paired_histograms(
    bins: np.ndarray, node: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum weights by node, feature and bin. Joint histograms of feature pairs halve the passes."""
    node_offset = node.astype(np.min_scalar_type(num_nodes * BINS**2 - 1)) * BINS
    histograms = np.empty((num_nodes, len(bins), BINS))
    for i in range(0, len(bins), 2):
        flat_idx = node_offset + bins[i]
        if i + 1 == len(bins):
            histograms[:, i] = np.bincount(flat_idx, weights, num_nodes * BINS).reshape(
                num_nodes, BINS
            )
            break
        flat_idx *= BINS
        flat_idx += bins[i + 1]
        joint_hists = np.bincount(flat_idx, weights, num_nodes * BINS**2).reshape(
            num_nodes, BINS, BINS
        )
        histograms[:, i], histograms[:, i + 1] = np.einsum(
            "nab->na", joint_hists
        ), np.einsum("nab->nb", joint_hists)
    return histograms


def _take_unchecked(
    values: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather values without bounds checks, over twice as fast. ``places`` must be valid indices."""
    return values.take(places, -1, out, "wrap")


def _boosting_histograms(
    active_trees: Mapping[int, Tree],
    pending_trees: Sequence[Sequence[Tree]],
    first: bool,
    block: _Block,
) -> list[np.ndarray]:
    """Compute each active tree's residual histograms for one block.

    At the root, rows are grouped by their side of each speculative split. At deeper levels, only
    the smaller child of each node is aggregated.
    """
    histograms = []
    for i, tree in active_trees.items():
        bins, labels, margins = block.bins, block.labels, block.state[i]
        node = tree.nodes(bins)
        if tree.levels:
            sibling_masks = (
                node == node_idx for node_idx in tree.smaller_siblings().tolist()
            )
            row_indices = np.flatnonzero(reduce(np.bitwise_or, sibling_masks))
            bins, labels, margins = (
                _take_unchecked(array, row_indices) for array in (bins, labels, margins)
            )
            node = _take_unchecked(node, row_indices) >> 1
        else:
            for feature, cut in reversed(tree.likely_roots):
                node = node + node + (bins[feature] > cut).view(np.uint8)
        residuals = labels * np.float32(2) - 1
        if not first:
            residuals = 2 * (
                residuals - np.tanh(_compute_margins(margins, pending_trees[i], bins))
            )
        weights = np.rint(residuals / _STEP).astype(np.float64) + (
            4 / _STEP + _BOOSTING_UNIT
        )
        packed = _paired_histograms(bins, node, weights, _count_histogram_groups(tree))
        histograms.append(_unpack_histograms(packed, _BOOSTING_UNIT))
    return histograms


def _count_histogram_groups(tree: Tree) -> int:
    return tree.width // 2 if tree.levels else 1 << len(tree.likely_roots)


def _grow_boosted_level(
    tree: Tree, group_hists: np.ndarray, parent_hists: np.ndarray | None, max_depth: int
) -> np.ndarray:
    """Add one level, or two if the root split matches a speculative split.

    Return the histograms of the last level added.
    """

    def add_level(histograms: np.ndarray) -> np.ndarray:
        counts, quantised_sums = histograms
        features = np.tile(np.arange(counts.shape[1]), (tree.width, 1))
        tree.grow(counts, quantised_sums * _STEP - 4 * counts, features, 1, max_depth)
        return histograms

    histograms = add_level(_derive_sibling_histograms(tree, group_hists, parent_hists))
    if len(tree.levels) != 1 or max_depth == 1:
        return histograms
    root_split = tree.levels[0].feature.item(), tree.levels[0].cut.item()
    if root_split not in tree.likely_roots:
        return histograms
    sides = np.arange(group_hists.shape[1]) >> tree.likely_roots.index(root_split) & 1
    return add_level(
        np.stack([group_hists[:, sides == side].sum(axis=1) for side in (0, 1)], axis=1)
    )


def _derive_sibling_histograms(
    tree: Tree, group_hists: np.ndarray, parent_hists: np.ndarray | None
) -> np.ndarray:
    """Return all last-level histograms, deriving each larger child as parent minus sibling."""
    if not tree.levels:
        return group_hists.sum(axis=1, keepdims=True)
    histograms = (parent_hists - group_hists).repeat(2, axis=1)
    histograms[:, tree.smaller_siblings()] = group_hists
    return histograms


def _unpack_histograms(packed: np.ndarray, count_unit: float) -> np.ndarray:
    return np.stack(np.divmod(packed.astype(np.int64), int(count_unit)))


def _compute_margins(
    base_margins: np.ndarray, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    """Add the trees' predictions to ``base_margins``, evaluating each shared split only once."""
    bitmaps = _split_bitmaps(bins, trees)
    return reduce(
        np.add,
        (tree.predict(bitmaps)[: len(base_margins)] for tree in trees),
        base_margins,
    )


def _update_margins(pending_trees: Sequence[Sequence[Tree]], block: _Block) -> _Block:
    margins = [
        _compute_margins(base_margins, trees, block.bins)
        for base_margins, trees in zip(block.state, pending_trees)
    ]
    return block._replace(state=np.array(margins))
