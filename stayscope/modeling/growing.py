"""Level-wise tree training from histograms that Spark aggregates over all examples.

Splits maximise variance reduction. The variance of a 0/1 label is half its Gini impurity, so
training on labels gives classification trees whose leaves hold churn rates. No per-customer state
is stored for a tree: each pass recomputes bootstrap weights, node assignments and residuals.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial, reduce
from itertools import batched
from operator import ior

import numpy as np
import pyarrow as pa

from stayscope.modeling.bins import MAX_BINS, Bins, Block, BinnedDataset, read_blocks
from stayscope.modeling.bundles import (
    Bundle,
    BundledExamples,
    read_bundles,
    store_bundles,
)
from stayscope.modeling.tallies import Crews, answer_bits, descend, flag_words
from stayscope.operators.array_sums import sum_over_batches
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate histogram cell budget per task, which limits how many forest trees share a pass.
PASS_CELLS = 32 << 20
# Up to this depth, a forest has few enough nodes to store one bit per node and customer.
BIT_LEVELS = 7
# Approximate number of terms per customer in each batch of bin lookups, to bound memory use.
TERMS_AT_ONCE = 4
# Number of likely root splits whose child histograms a boosting pass computes speculatively.
GUESSES = 4
CARD_QUESTIONS = 13
# Customers per chunk in a boosting pass, sized to fit in the CPU cache.
STRETCH_ROWS = 16_384
# Relative differences below this are treated as floating-point error.
NOISE = 1e-10

# A (term, threshold) pair, true when the customer's bin for that term exceeds the threshold.
SplitCondition = tuple[int, int]

_SPLIT = np.dtype(
    [("term", "i4"), ("cut", "u1"), ("gain", "f8"), ("n", "2f8"), ("mean", "2f8")]
)


@dataclass(frozen=True)
class Trees:
    """Trees of equal depth, one per row. Node 1 is the root; node n has children 2n and 2n + 1.

    Customers go right if their bin for the node's term exceeds its threshold. An unsplit node
    sends all customers left, so they all reach the last level, whose values are in ``leaves``.
    """

    terms: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @classmethod
    def roots(cls, count: int) -> "Trees":
        return cls(*(np.zeros((count, 1), dtype) for dtype in ("i4", "u1", "f8", "f8")))

    @property
    def width(self) -> int:
        return self.leaves.shape[1]

    @property
    def depth(self) -> int:
        return self.width.bit_length() - 1

    def deepened(self, splits: np.ndarray) -> "Trees":
        """Return these trees extended by one level, given a split for each tree and leaf."""
        return Trees(
            np.hstack([self.terms, splits["term"]]),
            np.hstack([self.cuts, splits["cut"]]),
            np.hstack([self.gains, splits["gain"]]),
            splits["mean"].reshape(len(splits), -1),
        )

    def route(
        self, tree: int, bins: Bins, codes: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index in the given tree for each of ``rows``."""
        return self.route_from(0, np.ones(len(rows), np.intp), tree, bins, codes, rows)

    def route_from(
        self,
        level: int,
        nodes: np.ndarray,
        tree: int,
        bins: Bins,
        codes: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Like ``route``, but start the traversal from ``nodes`` at the given ``level``."""
        if level == self.depth:
            return nodes - self.width
        nodes = nodes.astype(np.intp)
        terms = self.terms[tree]
        thresholds = self.cuts[tree]
        for _ in range(level, self.depth):
            goes_right = bins.at_nodes(codes, rows, nodes, terms) > thresholds.take(
                nodes
            )
            nodes += nodes
            nodes += goes_right
        nodes -= self.width
        return nodes

    def total(self, bins: Bins, codes: np.ndarray) -> np.ndarray:
        """Sum each customer's leaf values over all trees."""
        rows = np.arange(codes.shape[1])
        return sum(
            v.take(self.route(t, bins, codes, rows)) for t, v in enumerate(self.leaves)
        )


def _find_best_splits(
    cells: np.ndarray,
    nodes: np.ndarray,
    terms: np.ndarray,
    bins: Bins,
    num_nodes: int,
    least: int,
) -> np.ndarray:
    """Find each node's best split with at least ``least`` customers on each side.

    ``cells`` holds per-bin customer counts and target sums, concatenated for each pair of
    ``nodes`` and ``terms``. Ties go to the first split. If no split has a positive gain, the
    children inherit the node's mean.
    """
    sizes = bins.sizes[terms]
    pair_ids = np.arange(len(terms)).repeat(sizes)
    ends = sizes.cumsum()
    starts = ends - sizes
    cumulative = np.pad(cells, ((0, 0), (1, 0))).cumsum(axis=1, dtype=float)
    left = cumulative[:, 1:] - cumulative[:, starts].repeat(sizes, axis=1)
    right = cumulative[:, ends].repeat(sizes, axis=1) - cumulative[:, 1:]
    n, sums = np.stack([left, right], axis=1)
    means = sums / np.maximum(n, 1)
    node_sizes = np.maximum(n[0] + n[1], 1)
    diff = np.abs(means[0] - means[1])
    gains = (
        n[0] * n[1] / node_sizes * diff**2 * ((n.min(axis=0) >= least) & (diff > NOISE))
    )

    max_gains = np.zeros(num_nodes)
    node_ids = nodes[pair_ids]
    np.maximum.at(max_gains, node_ids, gains)
    tied = np.flatnonzero(gains >= max_gains[node_ids] * (1 - NOISE))
    unique_nodes, first_indices = np.unique(node_ids[tied], return_index=True)
    best = tied[first_indices]
    splits = np.zeros(num_nodes, _SPLIT)
    splits["cut"] = MAX_BINS
    splits["mean"][unique_nodes] = (sums[:, best].sum(axis=0) / node_sizes[best])[
        :, None
    ]
    best = best[gains[best] > 0]
    thresholds = best - starts[pair_ids[best]]
    split_fields = (
        terms[pair_ids[best]],
        thresholds,
        gains[best],
        n[:, best].T,
        means[:, best].T,
    )
    for name, values in zip(_SPLIT.names, split_fields):
        splits[name][node_ids[best]] = values
    return splits


def _leaf_histograms(examples: BinnedDataset, tree: Trees) -> np.ndarray:
    """Compute label histograms for every leaf and term in one pass."""
    bins = examples.bins

    def aggregate_block(block: Block) -> np.ndarray:
        leaves = tree.route(0, bins, block.codes, np.arange(len(block.keys)))
        return bins.histograms(block.codes, block.labels, leaves, tree.width)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(aggregate_block, read_blocks(batch, bins)))

    return sum_over_batches(
        examples.blocks, aggregate_batch, (2, tree.width, int(bins.sizes.sum()))
    )


def _split_leaves(tree: Trees, histograms: np.ndarray, bins: Bins, least: int) -> Trees:
    nodes, terms = np.divmod(np.arange(tree.width * len(bins.sizes)), len(bins.sizes))
    splits = _find_best_splits(
        histograms.reshape(2, -1), nodes, terms, bins, tree.width, least
    )
    return tree.deepened(splits[None])


def grow_tree(examples: BinnedDataset, depth: int, least: int) -> Trees:
    """Fit a tree to the labels, one pass per level, with at least ``least`` customers per leaf."""
    tree = Trees.roots(1)
    while tree.depth < depth:
        tree = _split_leaves(
            tree, _leaf_histograms(examples, tree), examples.bins, least
        )
    return tree


def _poisson_quantiles() -> np.ndarray:
    pmf = np.exp(-1) / np.cumprod([1, *range(1, 12)])
    return np.searchsorted(pmf.cumsum(), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        "u1"
    )


_DRAWS = _poisson_quantiles()


def bootstrap_weights(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return a tree's Poisson(1) bootstrap weights, derived deterministically from hashed ids."""
    multiplier = np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64) | 1
    return _DRAWS.take((keys * multiplier >> 48).view(np.int64))


def _sample_terms(
    rng: np.random.Generator, terms: int, tried: int, num_nodes: int
) -> np.ndarray:
    """Sample ``tried`` distinct terms per node with Floyd's algorithm, one column per node."""
    sampled = np.empty((tried, num_nodes), np.int32)
    for slot, max_term in enumerate(range(terms - tried, terms)):
        draws = rng.integers(max_term + 1, size=num_nodes)
        sampled[slot] = np.where((sampled[:slot] == draws).any(axis=0), max_term, draws)
    return sampled


class _SplitCandidates:
    """Candidate terms for one forest tree's splittable leaves, with their counts by label."""

    def __init__(
        self, bins: Bins, can_split: np.ndarray, tried: int, seed: int, tree: int
    ) -> None:
        self.bins = bins
        self.nodes = np.flatnonzero(can_split)
        self.width = len(can_split)
        rng = np.random.default_rng([seed, tree, self.width])
        self.terms = _sample_terms(rng, len(bins.sizes), tried, self.width)
        # Customers are grouped by leaf and label. Count order: label, slot, splittable leaf, bin.
        terms = self.terms[:, self.nodes]
        self.is_flag = np.isin(terms, bins.flags)
        self.flag_cells = self.is_flag.repeat(bins.sizes[terms].ravel())
        flags = bins.flags.searchsorted(self.terms).clip(max=len(bins.flags) - 1)
        self.flags = flags.astype(np.int32)
        self.by_flag = np.zeros((tried, 2 * self.width, 2), np.uint32)
        self.by_bin = np.zeros(2 * np.count_nonzero(~self.flag_cells), np.uint32)
        nodes = np.broadcast_to(self.nodes, terms.shape)[~self.is_flag]
        pairs = np.stack(
            [np.append(nodes, nodes + self.width), np.tile(terms[~self.is_flag], 2)]
        )
        num_chunks = 1 + len(nodes) // (TERMS_AT_ONCE * len(self.nodes))
        self.others = np.array_split(pairs, num_chunks, axis=1)

    def add(
        self,
        block: Block,
        words: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Count the sampled ``rows`` by leaf; ``words`` and ``weights`` cover the whole block."""
        groups = block.labels.take(rows).astype(np.min_scalar_type(2 * self.width - 1))
        groups *= self.width
        groups += leaves.astype(groups.dtype, copy=False)
        grouped_rows = Crews.line_up(rows, weights, groups, 2 * self.width)
        if self.is_flag.any():
            self.by_flag += grouped_rows.flag_counts(
                words, np.tile(self.flags, 2).astype(np.intp)
            )
        counts = [
            grouped_rows.bin_counts(self.bins, block.codes, *pairs)
            for pairs in self.others
        ]
        self.by_bin += np.concatenate(counts).astype(np.uint32)

    @property
    def counts(self) -> np.ndarray:
        counts = np.empty((2, len(self.flag_cells)), np.uint32)
        for label, flag_counts in enumerate(np.split(self.by_flag, 2, axis=1)):
            counts[label, self.flag_cells] = flag_counts[:, self.nodes][
                self.is_flag
            ].ravel()
        counts[:, ~self.flag_cells] = self.by_bin.reshape(2, -1)
        return counts

    def best_splits(self, counts: np.ndarray, least: int) -> np.ndarray:
        non_churners, churners = counts.reshape(2, -1)
        nodes = np.tile(self.nodes, len(self.terms))
        terms = self.terms[:, self.nodes].ravel()
        cells = np.stack([non_churners + churners, churners])
        return _find_best_splits(cells, nodes, terms, self.bins, self.width, least)


def _accumulate_split_counts(
    accumulators: dict[int, _SplitCandidates],
    forest: Trees,
    bins: Bins,
    blocks: Iterable[Block],
    seed: int,
) -> None:
    """Add each tree's bootstrap sample of ``blocks`` to its split candidate counts."""
    bit_depth = min(forest.depth, BIT_LEVELS)
    tree_ids = list(accumulators)
    pairs = np.stack(
        [
            forest.terms[tree_ids, : 1 << bit_depth],
            forest.cuts[tree_ids, : 1 << bit_depth],
        ],
        axis=2,
    )
    conditions, inverse = np.unique(pairs.reshape(-1, 2), axis=0, return_inverse=True)
    for block in blocks:
        masks = answer_bits(bins, block.codes, conditions)
        words = flag_words(bins, block.codes)
        for (tree, acc), condition_ids in zip(
            accumulators.items(), inverse.reshape(len(tree_ids), -1)
        ):
            weights = bootstrap_weights(block.keys, seed, tree)
            if len(rows := np.flatnonzero(weights > 0)):
                nodes = descend(masks, condition_ids, len(weights)).take(rows)
                leaves = forest.route_from(
                    bit_depth, nodes, tree, bins, block.codes, rows
                )
                acc.add(block, words, rows, leaves, weights)


def _find_forest_splits(
    examples: BinnedDataset,
    forest: Trees,
    can_split: np.ndarray,
    tried: int,
    least: int,
    seed: int,
) -> np.ndarray:
    """Find every tree's next splits. Counts are shuffled by tree, and only splits are collected."""
    bins = examples.bins
    spark = examples.blocks.sparkSession

    def count_partition(
        tree_ids: Sequence[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulators = {
            tree: _SplitCandidates(bins, can_split[tree], tried, seed, tree)
            for tree in tree_ids
        }
        blocks = (block for batch in batches for block in read_blocks(batch, bins))
        _accumulate_split_counts(accumulators, forest, bins, blocks, seed)
        for tree, acc in accumulators.items():
            yield pa.record_batch({"tree": [tree], "counts": [acc.counts.tobytes()]})

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for tree, counts in (row for batch in batches for row in zip(*batch.columns)):
            totals[tree.as_py()] += np.frombuffer(counts.as_py(), np.uint32).astype(
                np.int64
            )
        for tree, counts in totals.items():
            best = _SplitCandidates(
                bins, can_split[tree], tried, seed, tree
            ).best_splits(counts, least)
            yield pa.record_batch({"tree": [tree], "splits": [best.tobytes()]})

    splits = np.zeros(can_split.shape, _SPLIT)
    splits["cut"], splits["mean"] = MAX_BINS, forest.leaves[..., None]
    trees_per_pass = max(
        int(PASS_CELLS / (forest.width * tried * (2 * bins.sizes.mean() + 5))), 1
    )
    for tree_ids in batched(
        np.flatnonzero(can_split.any(axis=1)).tolist(), trees_per_pass
    ):
        splits_df = (
            examples.blocks.mapInArrow(
                partial(count_partition, tree_ids), "tree long, counts binary"
            )
            .repartition(spark.sparkContext.defaultParallelism, "tree")
            .mapInArrow(select_splits, "tree long, splits binary")
        )
        for tree, best in splits_df.collect():
            splits[tree, can_split[tree]] = np.frombuffer(best, _SPLIT)[can_split[tree]]
    return splits


def grow_forest(
    examples: BinnedDataset, count: int, depth: int, least: int, tried: int, seed: int
) -> Trees:
    """Fit ``count`` trees on bootstrap samples, evaluating ``tried`` random terms at each node.

    All trees grow together, level by level. The result is independent of data partitioning.
    """
    forest = Trees.roots(count)
    can_split = np.ones((count, 1), bool)
    while forest.depth < depth and can_split.any():
        splits = _find_forest_splits(examples, forest, can_split, tried, least, seed)
        forest = forest.deepened(splits)
        is_impure = (forest.leaves > 0) & (forest.leaves < 1)
        can_split = is_impure & (splits["n"].reshape(count, -1) >= 2 * least)
    return forest


def _split_conditions(tree: Trees) -> list[SplitCondition]:
    return list(zip(tree.terms[0, 1:].tolist(), tree.cuts[0, 1:].tolist()))


def _build_leaf_lookup(tree: Trees, conditions: Sequence[SplitCondition]) -> np.ndarray:
    """Map each bitmask of condition outcomes to a leaf; the first condition is the lowest bit.

    Any of the tree's conditions missing from ``conditions`` is treated as false.
    """
    masks = np.arange(1 << len(conditions))
    positions = {c: i for i, c in enumerate(conditions)}
    bits = np.array(
        [0, *(positions.get(c, len(conditions)) for c in _split_conditions(tree))]
    )
    nodes = np.ones_like(masks)
    for _ in range(tree.depth):
        nodes = 2 * nodes + (masks >> bits[nodes] & 1)
    return nodes - tree.width


def _build_split_masks(
    condition_lists: Sequence[Sequence[SplitCondition]], bins: Bins, bundle: Bundle
) -> np.ndarray:
    """Build an outcome bitmask for each of a bundle's value combinations and each condition list.

    Bits for conditions on columns outside the bundle stay unset.
    """
    dtype = np.min_scalar_type((1 << max(map(len, condition_lists))) - 1)
    # NumPy copies rows fastest if their length is a power of two.
    masks = np.zeros(
        (1 << (len(condition_lists) - 1).bit_length(), bundle.codes.shape[1]), dtype
    )
    codes = dict(zip(bundle.columns, bundle.codes))
    for mask, conditions in zip(masks, condition_lists):
        for position, (term, threshold) in enumerate(conditions):
            if bins.column_of(term) in codes:
                mask |= (bins.of_term(codes, term) > threshold).astype(
                    dtype
                ) << position
    return masks.T.copy()


@dataclass(frozen=True)
class _Scorecards:
    """A sum of shallow trees, stored as a few score lookup tables indexed by condition bitmask."""

    bins: Bins
    cards: Sequence[tuple[Sequence[SplitCondition], np.ndarray]] = ()

    def plus(self, tree: Trees) -> "_Scorecards":
        """Add each leaf pair to the scorecard with capacity that needs the fewest new conditions."""
        tree_conditions = _split_conditions(tree)
        cards = list(self.cards)
        for parent in range(tree.width // 2, tree.width):
            path = [
                tree_conditions[(parent >> shift) - 1] for shift in range(tree.depth)
            ]
            eligible = [
                i
                for i, card in enumerate(cards)
                if len({*card[0], *path}) <= CARD_QUESTIONS
            ]
            index = min(
                eligible,
                key=lambda i: len({*path} - {*cards[i][0]}),
                default=len(cards),
            )
            conditions, scores = cards[index] if eligible else ((), np.zeros(1))
            conditions = list(dict.fromkeys([*conditions, *path]))
            leaves = _build_leaf_lookup(tree, conditions)
            deltas = tree.leaves[0, leaves] * ((leaves + tree.width) // 2 == parent)
            cards[index : index + 1] = [
                (conditions, np.resize(scores, len(deltas)) + deltas)
            ]
        return replace(self, cards=cards)

    def histograms(
        self,
        labels: np.ndarray,
        bundles: Sequence[Bundle],
        conditions: Sequence[SplitCondition],
    ) -> np.ndarray:
        """Return customer counts and residual sums by outcome of ``conditions``, term and bin.

        A residual is the -1/1 label minus its expected value; scores are half the log-odds.
        """
        num_groups = 1 << len(conditions)
        condition_lists = [conditions, *(c for c, _ in self.cards)]
        mask_tables = [
            _build_split_masks(condition_lists, self.bins, bundle) for bundle in bundles
        ]
        odds_factors = [np.exp(2 * scores) for _, scores in self.cards]
        # Real parts count customers and imaginary parts sum residuals, so one addition does both.
        sums = [np.zeros(len(bits) * num_groups, complex) for bits in mask_tables]
        for start in range(0, len(labels), STRETCH_ROWS):
            chunk = slice(start, start + STRETCH_ROWS)
            combination_ids = [
                bundle.places[chunk].astype(np.intp) for bundle in bundles
            ]
            masks = reduce(
                ior,
                (
                    bits.take(ids, axis=0)
                    for bits, ids in zip(mask_tables, combination_ids)
                ),
            ).T
            odds = np.ones(masks.shape[1])
            weights = np.ones(masks.shape[1], complex)
            for factor, mask in zip(odds_factors, masks[1:]):
                odds *= factor.take(mask)
            weights.imag = 2 * (1 / (1 + odds) - (labels[chunk] == 0))
            groups = masks[0].astype(np.intp)
            for cells, ids in zip(sums, combination_ids):
                ids <<= len(conditions)
                ids |= groups
                np.add.at(cells, ids, weights)

        column_histograms = {}
        for bundle, cells in zip(bundles, sums):
            nonempty = np.flatnonzero(cells.real > 0)
            combination_ids, groups, weights = (
                nonempty // num_groups,
                nonempty % num_groups,
                cells[nonempty],
            )
            for column, codes in zip(
                bundle.columns, bundle.codes * np.intp(num_groups)
            ):
                histogram = np.zeros(
                    (self.bins.column_sizes[column], num_groups), complex
                )
                np.add.at(
                    histogram.ravel(), codes.take(combination_ids) + groups, weights
                )
                column_histograms[column] = np.array(
                    [histogram.real.T, histogram.imag.T]
                )
        return self.bins.by_term(column_histograms)


def _compute_target_histograms(
    examples: BundledExamples, cards: _Scorecards, conditions: Sequence[SplitCondition]
) -> np.ndarray:
    """Compute the next tree's target histograms by outcome of ``conditions``, in one pass."""
    bins = examples.bins

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            cards.histograms(*block, conditions) for block in read_bundles(batch, bins)
        )

    shape = (2, 1 << len(conditions), int(bins.sizes.sum()))
    histograms = sum_over_batches(examples.blocks, aggregate_batch, shape)
    if cards.cards:
        # Twice the residual is the negative gradient of twice the log loss.
        histograms[1] *= 2
    return histograms


def _fit_boosting_round(
    examples: BundledExamples,
    cards: _Scorecards,
    root_candidates: Sequence[SplitCondition],
    depth: int,
    least: int,
) -> tuple[Trees, list[SplitCondition]]:
    """Fit one tree and return it with the most likely root splits for the next round.

    A pass is saved when the chosen root split is in ``root_candidates``.
    """
    bins, tree, conditions = examples.bins, Trees.roots(1), root_candidates
    histograms = _compute_target_histograms(examples, cards, conditions)
    terms = np.arange(len(bins.sizes))
    term_splits = _find_best_splits(
        histograms.sum(axis=1), terms, terms, bins, len(terms), least
    )
    top_splits = term_splits[np.argsort(-term_splits["gain"], kind="stable")[:GUESSES]]
    while tree.depth < depth:
        if not {*_split_conditions(tree)} <= {*conditions}:
            conditions = list(dict.fromkeys(_split_conditions(tree)))
            histograms = _compute_target_histograms(examples, cards, conditions)
        leaves = _build_leaf_lookup(tree, conditions)
        leaf_histograms = [
            histograms[:, leaves == leaf].sum(axis=1) for leaf in range(tree.width)
        ]
        tree = _split_leaves(tree, np.stack(leaf_histograms, axis=1), bins, least)
    return tree, top_splits[["term", "cut"]].tolist()


def train_boosted_trees(
    examples: BinnedDataset, rounds: int, rate: float, depth: int, least: int
) -> Trees:
    """Fit gradient-boosted trees with log loss; a customer's leaf values sum to half the log-odds.

    The first tree fits the -1/1 labels. Later trees fit the residuals and are scaled by ``rate``.
    """
    bundled = store_bundles(examples)
    trees = []
    cards = _Scorecards(examples.bins)
    root_candidates = []
    for _ in range(rounds):
        tree, root_candidates = _fit_boosting_round(
            bundled, cards, root_candidates, depth, least
        )
        trees.append(replace(tree, leaves=(rate if trees else 1) * tree.leaves))
        cards = cards.plus(trees[-1])
    return Trees(*map(np.vstack, zip(*map(astuple, trees))))
