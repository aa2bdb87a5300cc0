"""Test the binned random forest used for tables too large for MLlib's implementation."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from holdfast.operators import classifiers, forests, trees
from holdfast.operators.classifiers import RandomForest, build_training_set
from holdfast.operators.models import BinnedForestModel, ForestModel
from holdfast.operators.trees import (
    BINS,
    BinnedBlock,
    Tree,
    TreeSettings,
    TreeTraversal,
)
from tests.brute_force import roc_auc
from tests.support import make_df, to_pandas

N_ROWS = 12_000


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [rng.normal(size=(N_ROWS, 3)), rng.integers(0, 2, N_ROWS), np.zeros(N_ROWS)]
    )
    churn = (
        2 * features[:, 0] + features[:, 1] * features[:, 3] > rng.logistic(size=N_ROWS)
    ).astype("int32")
    return build_training_set(
        make_df(spark, customer_id=range(N_ROWS), churn=churn, features=features), 5
    )


def score_to_pandas(model, training):
    return to_pandas(model.score(training.frame), "customer_id")


def impurity(labels, weights, criterion) -> float:
    probs = np.bincount(labels, weights, 2) / max(weights.sum(), 1)
    probs = probs[probs > 0]
    return weights.sum() * (
        1 - (probs**2).sum() if criterion == "gini" else -(probs * np.log2(probs)).sum()
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_each_split_minimizes_impurity_on_bootstrap_sample(criterion, monkeypatch):
    monkeypatch.setattr(trees, "_pruned", lambda nodes: nodes)
    rng = np.random.default_rng(1)
    bins, labels = rng.integers(0, BINS, (400, 3)), rng.integers(0, 2, 400)
    block = BinnedBlock((2 * bins + labels[:, None]).astype("u1"))
    tree = Tree(TreeSettings(criterion, 11, 3, 3, 77), 0)
    sample = tree.bootstrap(0, block)
    while tree.open.size:
        tree.split(tree.count([tree.bootstrap(0, block)]))
    bins, labels, weights = (
        bins[sample.starts // 3],
        labels[sample.starts // 3],
        sample.weights.astype(int),
    )
    leaf_ids = tree.bootstrap(0, block).at
    queue = [(0, 0, np.arange(len(labels)))]

    def compute_split_impurity(rows, is_right) -> float:
        return sum(
            impurity(labels[child], weights[child], criterion)
            for child in (rows[is_right], rows[~is_right])
        )

    for node_id, depth, rows in queue:
        node = tree.nodes[node_id]
        assert node["share"] == pytest.approx(
            np.average(labels[rows], weights=weights[rows])
        )
        is_right = bins[rows, node["feature"]] > node["cut"] // 2
        if depth < 11:
            best = min(
                compute_split_impurity(rows, col > threshold)
                for col in bins[rows].T
                for threshold in set(col)
            )
            assert compute_split_impurity(rows, is_right) == pytest.approx(best)
        if node["left"] == node_id:
            assert (leaf_ids[rows] == node_id).all()
        else:
            queue += [
                (node["left"], depth + 1, rows[~is_right]),
                (node["left"] + 1, depth + 1, rows[is_right]),
            ]
    assert len(queue) == len(tree.nodes) and queue[-1][1] == 11


def test_large_table_uses_binned_forest_and_matches_mllib(training, monkeypatch):
    forest = RandomForest(n_estimators=64, max_depth=6, max_features=3)
    binned_model = forest.fit(training)
    monkeypatch.setattr(classifiers, "SMALL_FOREST_ROWS", N_ROWS)
    mllib_model = forest.fit(training)
    assert isinstance(binned_model, BinnedForestModel) and isinstance(
        mllib_model, ForestModel
    )
    actual = score_to_pandas(binned_model, training)
    expected = score_to_pandas(mllib_model, training)
    assert (actual.probability - expected.probability).abs().mean() < 0.02
    assert (
        abs(
            roc_auc(actual.churn, actual.probability)
            - roc_auc(actual.churn, expected.probability)
        )
        < 3e-3
    )
    assert binned_model.importances() == pytest.approx(
        mllib_model.importances(), abs=0.02
    )


def test_sharded_fit_matches_single_shard_fit(training, monkeypatch):
    monkeypatch.setattr(forests, "BLOCK_ROWS", 2_000)
    forest = RandomForest(n_estimators=9, max_depth=10)
    unsharded = forest.fit(training)
    monkeypatch.setattr(forests, "SHARD_ROWS", 4_000)
    sharded = forest.fit(training)
    assert (
        sorted(sharded.trees.collect()) == sorted(unsharded.trees.collect())
        and unsharded.trees.count() == 9
    )


def test_multi_pass_scoring_of_deep_forest_variants_matches_separate_fits(
    spark, monkeypatch
):
    features_expr = "transform(sequence(1, 9), i -> hash(id, i) * 1D) AS features"
    noise_df = spark.range(N_ROWS).selectExpr(
        "id AS customer_id", "pmod(hash(id), 2) AS churn", features_expr
    )
    training = build_training_set(noise_df, 9)
    variants = [
        RandomForest(criterion="entropy", max_depth=None, n_estimators=n_trees)
        for n_trees in (2, 3)
    ]
    models = [variant.fit(training) for variant in variants]
    assert min(row.depth for row in models[1].trees.collect()) > 20
    expected = [score_to_pandas(model, training).probability for model in models]
    monkeypatch.setattr(forests, "TREE_BYTES_PER_PASS", 1)
    actual = to_pandas(
        variants[0].score_variants(training, training.frame, variants), "customer_id"
    )
    np.testing.assert_array_equal(np.stack(actual.probabilities).T, expected)


def make_random_block(n_rows: int, n_features: int = 10) -> BinnedBlock:
    rng = np.random.default_rng(2)
    return BinnedBlock(
        (
            2 * rng.integers(0, BINS, (n_rows, n_features))
            + rng.integers(0, 2, (n_rows, 1))
        ).astype("u1")
    )


def grow_tree(block: BinnedBlock, depth: int) -> Tree:
    tree = Tree(TreeSettings("gini", 30, 3, block.codes.shape[1], 77), 0)
    for _ in range(depth):
        tree.split(tree.count([tree.bootstrap(0, block)]))
    return tree


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("width", [10, 11])
@pytest.mark.parametrize("levels", [0, 1, 5, 8, 20])
def test_traversal_routes_each_row_to_expected_leaf(levels, width):
    block = make_random_block(9_001, width)
    subset = np.arange(0, 9_001, 3)
    nodes = grow_tree(block, levels).nodes
    expected = np.zeros(9_001, int)
    for _ in range(levels):
        splits = nodes[expected]
        expected = splits["left"] + (
            block.codes[range(9_001), splits["feature"]] > splits["cut"]
        )
    traversal = TreeTraversal(nodes, levels, width)
    np.testing.assert_array_equal(traversal.locate(block), expected)
    np.testing.assert_array_equal(
        traversal.locate(block, subset, block.handles[subset]), expected[subset]
    )


def test_traversal_uses_less_memory_than_one_bitmap_per_node():
    block = make_random_block(50_000)
    traversal = TreeTraversal(grow_tree(block, 8).nodes, 8, 10)
    assert (
        measure_peak_bytes(
            lambda: traversal.locate(block, np.arange(10), block.handles[:10])
        )
        < 100 * 50_000 / 8
    )


def test_full_block_counts_match_chunked_counts_with_bounded_memory():
    block = make_random_block(50_000)
    tree = grow_tree(block, 3)
    sample = tree.bootstrap(0, block)
    chunks = [
        trees.BootstrapSample(block, *chunk)
        for chunk in zip(*(np.array_split(arr, 100) for arr in sample[1:]))
    ]
    np.testing.assert_array_equal(tree.count([sample]), tree.count(chunks))
    assert measure_peak_bytes(lambda: tree.count([sample])) < 24 * len(sample.at)


@pytest.mark.parametrize("cores", [8, 12])
def test_tasks_per_shard_keeps_core_utilization_high_for_any_shard_count(cores):
    for n_shards in range(1, 20):
        n_tasks = n_shards * forests._tasks_per_shard(n_shards, cores)
        assert n_tasks / (n_tasks + -n_tasks % cores) >= 0.9 and n_tasks < 10 * cores


@pytest.mark.parametrize(
    ("largest", "size"), [(0, 1), (255, 1), (256, 2), (65_535, 2), (65_536, 4)]
)
def test_packed_counts_round_trip_using_smallest_dtype(largest, size):
    counts = np.linspace(0, largest, 24).astype("<u4").reshape(2, 3, 4).swapaxes(0, 1)
    assert len(packed := forests._pack_counts(counts)) == 24 * size + 1
    np.testing.assert_array_equal(forests._unpack_counts(packed), counts.ravel())


def test_scoring_task_initializes_each_tree_once_across_blocks(
    spark, training, monkeypatch
):
    model = RandomForest(n_estimators=3).fit(training)
    expected = score_to_pandas(model, training).probability
    call_count = spark.sparkContext.accumulator(0)
    original_voter = forests._voter
    monkeypatch.setattr(forests, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(
        forests, "_voter", lambda *args: call_count.add(1) or original_voter(*args)
    )
    actual = model.score(training.frame).toPandas().sort_values("customer_id")
    assert call_count.value == 3
    np.testing.assert_array_equal(actual.probability, expected)
