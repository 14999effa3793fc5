"""Tests for binned trees on large tables, compared with MLlib and reference calculations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from garoa.models import binned_trees, classifiers
from garoa.models.bundle import load_bundle, save_bundle
from garoa.models.preparation import prepare_training, split_by_time
from garoa.plans.training import train_and_report
from garoa.schemas import LABEL
from tests import by_hand
from tests.builders import day, synthetic_gold
from tests.compare import tuples


@pytest.fixture(scope="module")
def planted(spark):
    return synthetic_gold(spark)


@pytest.fixture(scope="module")
def training(planted):
    return prepare_training(split_by_time(planted, day(150))[0])


def force_large_data_path(monkeypatch):
    monkeypatch.setattr(classifiers, "_MLLIB_TREE_ROWS", 0)
    monkeypatch.delattr(classifiers, "_tree_examples")


def probabilities(model, df):
    return np.array(tuples(model.score(df), "record_id", "probability"))[:, 1]


def test_binned_boosting_matches_mllib(spark, training, monkeypatch):
    variants = [
        {"maxIter": 10, "maxDepth": 2},
        {"maxIter": 3, "maxDepth": 3, "stepSize": 0.1},
    ]
    expected = classifiers.fit_boosted_variants(training, variants)
    force_large_data_path(monkeypatch)
    for binned, mllib in zip(
        classifiers.fit_boosted_variants(training, variants), expected
    ):
        scores = probabilities(mllib, training.rows)
        assert probabilities(binned, training.rows) == pytest.approx(scores, abs=1e-5)
        importances = dict(tuples(mllib.importances(spark)))
        assert dict(tuples(binned.importances(spark))) == pytest.approx(
            importances, abs=1e-5
        )


def test_binned_forest_is_independent_of_partitioning_and_round_trips(
    spark, lake, planted, training, monkeypatch
):
    holdout = split_by_time(planted, day(150))[1]
    labels = np.array(tuples(holdout, "record_id", LABEL))[:, 1]
    baseline = by_hand.roc_auc(
        probabilities(classifiers.fit_forest(training), holdout), labels
    )
    force_large_data_path(monkeypatch)
    forest = classifiers.fit_forest(training)
    depths = [tree.depth for tree in forest.classifier.trees]
    assert (forest.classifier.getNumTrees, len(depths), max(depths)) == (150, 150, 6)
    scores = probabilities(forest, holdout)
    assert by_hand.roc_auc(scores, labels) == pytest.approx(baseline, abs=0.02)
    assert tuples(forest.top_features(spark, 1), "feature") == [
        ("pressure_change_24h",)
    ]

    repartitioned = prepare_training(
        training.rows.repartition(3).sortWithinPartitions("temp_max")
    )
    save_bundle(spark, classifiers.fit_forest(repartitioned), lake.bundle)
    assert (
        probabilities(load_bundle(spark, lake.bundle), holdout).tolist()
        == scores.tolist()
    )


def test_row_counts_are_exact_across_multiple_blocks(spark):
    size = 2 * binned_trees._BLOCK_ROWS + 5
    label = (col("id") % 20 >= 15).cast("int").alias(LABEL)
    features = [(col("id") % n).cast("double").alias(f"x{n}") for n in (1, 3, 20)]
    df = spark.range(0, size, 1, 1).select(
        xxhash64("id").alias("fingerprint"), label, *features
    )
    edges = binned_trees.compute_bin_edges(df, size)
    positives = int((np.arange(size) % 20 >= 15).sum())

    settings = {"maxIter": 1, "maxDepth": 2, "stepSize": 0.1}
    ((tree,),) = binned_trees.grow_boosted(df, size, edges, [settings])
    assert tree.rows[1].tolist() == [size - positives, positives]
    assert tree.totals[1].tolist() == [positives - size, positives]
    assert tree.levels[1].feature.tolist() == [-1, -1]

    settings = {"numTrees": 4, "maxDepth": 3, "minInstancesPerNode": 9000}
    forest = binned_trees.grow_forest(df, size, edges, settings, 1)
    assert len({tree.rows[0].item() for tree in forest}) == 4
    for tree in forest:
        leaf_counts = tree.rows[-1][tree.rows[-1] > 0]
        assert (
            leaf_counts.sum() == pytest.approx(size, rel=0.02)
            and leaf_counts.min() >= 9000
        )


def test_large_data_path_trains_and_reports_all_models(lake, planted, monkeypatch):
    force_large_data_path(monkeypatch)
    monkeypatch.setitem(classifiers.BOOSTING_SETTINGS, "maxIter", 3)
    report = train_and_report(planted, lake, day(150)).filter("line = 'macro avg'")
    recalls = dict(tuples(report, "model", "recall"))
    assert recalls.keys() == {"logistic", "forest", "boosted"}
    assert min(recalls["forest"], recalls["boosted"]) > 0.8


def test_boosting_histograms_count_at_most_half_the_rows_below_root():
    bins = np.array([np.arange(320) % 32], np.uint8)
    tree = binned_trees.Tree()
    block = binned_trees._Block(
        bins, (bins[0] >= 24).view(np.uint8), np.zeros((1, 320), "f4")
    )
    ((counts, steps),) = binned_trees._boosting_histograms({0: tree}, [[]], True, block)
    tree.grow(
        counts, steps * binned_trees._STEP - 4 * counts, np.zeros((1, 1), int), 1, 2
    )
    ((counts, _),) = binned_trees._boosting_histograms({0: tree}, [[]], True, block)
    assert tree.rows[1].tolist() == [240, 80] and counts.sum() == 80


@pytest.mark.parametrize("depth", range(binned_trees.MAX_DEPTH))
def test_masked_and_sorted_histograms_match_reference(depth):
    rng = np.random.default_rng(depth)
    tree = binned_trees.Tree()
    size = 1003
    bins = rng.integers(0, 32, (7, size), np.uint8)
    weights = rng.integers(0, 4, size) * 1.0
    for level in range(depth):
        feature = rng.integers(-1, 7, 1 << level)
        threshold = np.where(feature < 0, 31, rng.integers(0, 31, 1 << level))
        tree.levels.append(binned_trees.Level(feature, threshold, np.ones(1 << level)))
    split_masks = np.packbits(bins[:, None] > np.arange(32)[:, None], axis=2)
    node_ids = tree.nodes_from_bits(split_masks)[:size]
    assert node_ids.tolist() == tree.nodes(bins).tolist()

    candidates = rng.integers(0, 7, (tree.width, 3))
    expected = np.zeros((tree.width, 3, 32))
    for row, node_id in enumerate(node_ids):
        expected[node_id, range(3), bins[candidates[node_id], row]] += weights[row]
    for histogram_fn in (
        binned_trees._masked_histograms,
        binned_trees._sorted_histograms,
    ):
        assert (
            histogram_fn(bins, node_ids, weights, candidates).tolist()
            == expected.tolist()
        )


def test_speculative_root_splits_save_passes_without_changing_trees(spark, monkeypatch):
    label = (
        (col("id") % 20 + col("id") % 7 + col("id") % 3 > 16).cast("int").alias(LABEL)
    )
    features = [(col("id") % n).cast("double").alias(f"x{n}") for n in (7, 11, 20)]
    df = spark.range(0, 5000, 1, 1).select(
        xxhash64("id").alias("fingerprint"), label, *features
    )
    edges = binned_trees.compute_bin_edges(df, 5000)
    aggregate = binned_trees._add_up
    passes = []

    def aggregate_spy(*args):
        passes[-1] += 1
        return aggregate(*args)

    def fit_trees():
        passes.append(0)
        settings = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.04}
        (trees,) = binned_trees.grow_boosted(df, 5000, edges, [settings])
        return [
            np.array(item).tolist()
            for tree in trees
            for item in (*tree.levels, *tree.totals)
        ]

    monkeypatch.setattr(binned_trees, "_add_up", aggregate_spy)
    with_speculation = fit_trees()
    monkeypatch.setattr(binned_trees, "_LIKELY_ROOTS", 0, raising=False)
    assert with_speculation == fit_trees()
    assert passes == [9, 12]


def random_tree(rng, depth, num_features):
    tree = binned_trees.Tree()
    for level in range(depth):
        feature, split_index = (
            rng.integers(0, high, 1 << level) for high in (num_features, 3)
        )
        tree.levels.append(
            binned_trees.Level(feature, 8 * split_index + 7, np.ones(1 << level))
        )
    tree.rows, tree.totals = [np.ones(tree.width)], [rng.random(tree.width)]
    return tree


def spy_on(monkeypatch, name):
    original, calls = getattr(np, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(np, name, spy)
    return calls


def test_deep_forest_level_scans_sampled_rows_once_per_feature_pair(monkeypatch):
    rng, size = np.random.default_rng(1), 4001
    bins, labels = (rng.integers(0, high, (7, size), np.uint8) for high in (32, 2))
    block = binned_trees._Block(
        bins, labels[0], rng.integers(0, 1 << 64, size, np.uint64)
    )
    tree = random_tree(rng, 5, 7)
    features = rng.integers(0, 7, (1, 32, 5))
    passes = spy_on(monkeypatch, "bincount")
    ((counts, _),) = binned_trees._forest_histograms(
        [tree], np.ones(1, np.uint64), features, block
    )
    assert [len(cells) / size for cells, *_ in passes] == pytest.approx(
        [0.632] * 3, abs=0.03
    )
    assert counts.sum(axis=(0, 2)) == pytest.approx([size] * 5, rel=0.05)


@pytest.mark.parametrize("size", [0, 1003])
def test_compute_margins_evaluates_shared_splits_once(monkeypatch, size):
    rng = np.random.default_rng(size)
    bins = rng.integers(0, 32, (2, size), np.uint8)
    trees = []
    expected = np.zeros(size, np.float32)
    for _ in range(7):
        trees.append(tree := random_tree(rng, 4, 2))
        expected += tree.totals[-1].astype(np.float32)[tree.nodes(bins)]
    comparisons = spy_on(monkeypatch, "packbits")
    margins = binned_trees._compute_margins(np.zeros(size, np.float32), trees, bins)
    assert margins.tolist() == expected.tolist()
    # Two features with three split thresholds each, plus the threshold used for leaves.
    assert len(comparisons) == 7


def test_blocks_are_cached_deserialized_with_disk_spill(spark):
    df = spark.range(10).selectExpr(
        "id AS fingerprint", "1 AS label", "double(id) AS value"
    )
    blocks = binned_trees._build_blocks(df, 10, [np.array([4.5])], 1)
    storage_level = blocks.getStorageLevel()
    blocks.unpersist()
    assert storage_level.deserialized and storage_level.useDisk
