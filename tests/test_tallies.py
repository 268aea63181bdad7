"""Test that the random forest's bit-packed split counts match a naive loop."""

from unittest.mock import Mock

import numpy as np
import pytest

from stayscope.modeling import growing
from stayscope.modeling.bins import Bins, Block
from stayscope.modeling.growing import Trees, bootstrap_weights

FLAG = np.array([0.5])
NUMBER = np.arange(31) + 0.5
CONSTANT = np.array([])


def make_random_block(bins, size, rng):
    codes = np.stack([rng.integers(n, size=size) for n in bins.column_sizes]).astype(
        bins.dtype
    )
    keys = rng.integers(1 << 64, size=size, dtype=np.uint64)
    return Block(keys, rng.integers(2, size=size, dtype=np.uint8), codes)


def make_random_trees(bins, num_trees, depth, rng):
    terms = rng.integers(min(len(bins.sizes), 100), size=(num_trees, 1 << depth))
    thresholds = rng.integers(np.maximum(bins.sizes[terms] - 1, 1)).astype(np.uint8)
    return Trees(terms, thresholds, np.zeros(terms.shape), rng.normal(size=terms.shape))


@pytest.mark.parametrize("depth", [0, 3, 7, 8, 9])
@pytest.mark.parametrize(
    "bins",
    [
        Bins([NUMBER, *[FLAG] * 70, CONSTANT, NUMBER], []),
        Bins([FLAG, NUMBER, FLAG], [9, 300]),
        Bins([NUMBER] * 9, []),
        Bins([FLAG] * 9, []),
    ],
)
def test_split_counts_match_naive_loop(bins, depth):
    rng = np.random.default_rng(depth)
    blocks = [make_random_block(bins, size, rng) for size in (1, 1, 64, 1501)]
    forest = make_random_trees(bins, 2, depth, rng)
    is_open = np.arange(1 << depth) % 5 != 3
    candidates_by_tree = {
        tree: growing._SplitCandidates(bins, is_open, 9, 1, tree) for tree in (1, 0)
    }
    growing._accumulate_split_counts(candidates_by_tree, forest, bins, blocks, 1)

    keys, labels, codes = map(
        np.hstack, zip(*((b.keys, b.labels, b.codes) for b in blocks))
    )
    for tree, candidates in candidates_by_tree.items():
        weights = bootstrap_weights(keys, 1, tree)
        leaves = forest.route(tree, bins, codes, np.arange(len(keys)))
        expected = [
            np.bincount(
                bins.of_term(codes, terms[node]),
                weights * (leaves == node) * (labels == label),
                bins.sizes[terms[node]],
            )
            for label in (0, 1)
            for terms in candidates.terms
            for node in np.flatnonzero(is_open)
        ]
        assert np.array_equal(
            candidates.counts, np.concatenate(expected).reshape(2, -1)
        )


def test_indicators_and_upper_tree_levels_avoid_per_row_lookups(monkeypatch):
    bins = Bins([FLAG] * 60, [])
    rng = np.random.default_rng(0)
    block = make_random_block(bins, 5000, rng)
    forest = make_random_trees(bins, 1, 7, rng)
    monkeypatch.setattr(Bins, "at_nodes", at_nodes_spy := Mock(wraps=bins.at_nodes))
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    candidates = growing._SplitCandidates(bins, np.ones(128, bool), 8, 1, 0)
    growing._accumulate_split_counts({0: candidates}, forest, bins, [block], 1)
    assert candidates.counts.sum() == 8 * bootstrap_weights(block.keys, 1, 0).sum()
    assert at_nodes_spy.call_count == 0
    assert sum(len(call.args[0]) for call in bincount_spy.call_args_list) == 0
