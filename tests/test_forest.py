"""Tests for random forest bootstrap sampling, split optimality and invariance to partitioning."""

from dataclasses import astuple

import numpy as np
from pytest import approx

from stayscope.modeling import bins, growing
from stayscope.modeling.bins import Bins, checkpoint_blocks
from stayscope.modeling.growing import bootstrap_weights, grow_forest

RNG = np.random.default_rng(7)
KEYS = RNG.integers(1 << 63, size=900)
# Two numeric features and a 12-level category index give 14 terms after one-hot encoding.
FEATURES = RNG.integers([6, 2, 12], size=(len(KEYS), 3))
DESIGN_MATRIX = np.hstack([FEATURES[:, :2], FEATURES[:, 2:] == np.arange(12)])
LABELS = (
    RNG.random(len(KEYS)) < FEATURES[:, 0] / 10 + 0.4 * DESIGN_MATRIX[:, 5]
).astype(int)
BINS = Bins([np.arange(5) + 0.5, np.array([0.5])], [12])


def examples(spark, num_partitions):
    records = zip(KEYS.tolist(), LABELS.tolist(), FEATURES.astype(float).tolist())
    training_df = spark.createDataFrame(records, "key long, label int, x array<double>")
    return checkpoint_blocks(training_df.repartition(num_partitions), BINS, len(KEYS))


def compute_impurity(weights):
    return weights @ (LABELS - np.average(LABELS, weights=weights)) ** 2


def test_each_node_uses_best_split_for_bootstrap_sample(spark):
    forest = grow_forest(
        examples(spark, 2), count=3, depth=4, least=20, tried=14, seed=1
    )
    for tree in range(3):
        node_weights = {
            1: bootstrap_weights(KEYS.view(np.uint64), 1, tree).astype(float)
        }
        for node in range(1, 16):
            weights = node_weights[node]
            left_candidates = (
                weights * (values <= threshold)
                for values in DESIGN_MATRIX.T
                for threshold in range(5)
            )
            valid_candidates = (
                left
                for left in left_candidates
                if 20 <= left.sum() <= weights.sum() - 20
            )
            gains = [
                compute_impurity(weights)
                - compute_impurity(left)
                - compute_impurity(weights - left)
                for left in valid_candidates
            ]
            assert forest.gains[tree, node] == approx(max(gains, default=0))
            right_mask = (
                DESIGN_MATRIX[:, forest.terms[tree, node]] > forest.cuts[tree, node]
            )
            node_weights[2 * node], node_weights[2 * node + 1] = (
                weights * ~right_mask,
                weights * right_mask,
            )
        for leaf, positive_rate in enumerate(forest.leaves[tree], start=16):
            if node_weights[leaf].any():
                assert positive_rate == approx(
                    np.average(LABELS, weights=node_weights[leaf])
                )


def test_forest_is_independent_of_partition_and_pass_counts(spark, monkeypatch):
    settings = {"count": 6, "depth": 3, "least": 5, "tried": 4, "seed": 1}
    baseline_forest = grow_forest(examples(spark, 1), **settings)
    monkeypatch.setattr(bins, "TASK_ROWS", (300, 300))
    monkeypatch.setattr(growing, "PASS_CELLS", 500)
    partitioned_forest = grow_forest(examples(spark, 5), **settings)
    assert all(
        map(np.array_equal, astuple(baseline_forest), astuple(partitioned_forest))
    )
    assert len(set(baseline_forest.terms[:, 1])) > 1


def test_bootstrap_samples_are_uncorrelated_and_full_size():
    keys = np.random.default_rng(0).integers(1 << 64, size=100_000, dtype=np.uint64)
    weights = np.stack([bootstrap_weights(keys, 42, tree) for tree in range(20)])
    assert weights.mean(axis=1) == approx(1, abs=0.02)
    assert np.cov(weights) == approx(np.eye(20), abs=0.03)
