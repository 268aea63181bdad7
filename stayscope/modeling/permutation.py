"""Permutation importance: the drop in average precision when one predictor is permuted.

Each predictor is permuted across all holdout customers and the scores are ranked exactly, for every
predictor and repeat. The ``deal`` column indexes the permutations, with 0 as the unpermuted
baseline. ``slot`` indexes the predictors and ``band`` the score buckets.

1. For each permutation, send each customer's log-odds contributions (``shares``) to a random
   position. Low-cardinality contributions are dictionary-encoded and bit-packed.
2. Rescore each block of customers with the contributions it receives. Most scores repeat across
   permutations, so each distinct score is shuffled once, with a bitmask of its permutations.
3. Rank each bucket of a predictor's scores once for all permutations, and sum the precision at its
   churners, offset by the counts in higher buckets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull

from stayscope.checks import require_columns
from stayscope.functions.sql import sql_literals, named_columns
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.splits import SEED
from stayscope.operators.ordering import add_shuffled_positions
from stayscope.operators.reshape import create_constant_table, union_tables
from stayscope.schema import PREDICTORS
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

REPEATS = 20
BLOCK_ROWS = 32_768
BAND_ROWS = 4_000_000
PASS_ROWS = 1_000_000_000
# These two limit the size of the sample used to compute bucket edges, and of the edge broadcast.
MAX_BANDS = 32_768
PILOT_ROWS_PER_BAND = 16
# Above this cardinality, a predictor's contributions are sent as doubles, not dictionary codes.
MAX_CODES = 1 << 16

_MASK_BITS = 32
_FEISTEL_ROUNDS = 8
_BAND = ["slot", "band"]
_PIECES = (
    "slot long, churn_flag long, band long, n array<long>, "
    "scores binary, masks binary, powers binary"
)
_ABOVE = "slot long, band long, deal int, churners long, customers long"


class RandomPermutation:
    """A seeded random permutation of ``range(size)`` that any task can apply to its own rows.

    Uses a Feistel network on a square grid, with cycle walking for out-of-range positions.
    """

    def __init__(self, size: int, seed: int, repeat: int) -> None:
        self._size = size
        self._side = max(math.isqrt(size) + 1, 16)
        rng = np.random.default_rng([seed % (1 << 64), repeat])
        self._shifts = rng.integers(
            self._side, size=(_FEISTEL_ROUNDS, self._side), dtype=np.int32
        )

    def __call__(self, positions: np.ndarray) -> np.ndarray:
        permuted = positions.copy()
        pending = np.arange(len(positions))
        while len(pending):
            left, right = np.divmod(permuted[pending], self._side)
            for shifts in self._shifts:
                left, right = right, (left + shifts[right]) % self._side
            permuted[pending] = left * self._side + right
            pending = pending[permuted[pending] >= self._size]
        return permuted


def _pack(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the numbers between consecutive bounds as bytes, which Spark moves without parsing."""
    offsets = (bounds * numbers.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack(packed: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def _to_contribution_matrix(customers: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``shares`` column to a matrix of shape (predictors, customers)."""
    return pc.list_flatten(customers["shares"]).to_numpy().reshape(len(customers), -1).T


def _sum_other_contributions(contribs: np.ndarray) -> np.ndarray:
    """Return each predictor's leave-one-out sum.

    Subtracting from a total instead would introduce rounding errors that break ties.
    """
    return np.stack(
        [sum(np.delete(contribs, slot, axis=0)) for slot in range(len(contribs))]
    )


def _to_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Apply the sigmoid. Customers are ranked by probability, so saturated scores are tied."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def _bucket_scores(
    scores: np.ndarray, edges: np.ndarray, **labels: int
) -> pa.RecordBatch:
    """Encode ``scores``, shaped (permutations, customers), as a labelled row per non-empty bucket.

    Each entry represents ``2 ** power`` occurrences of a score in each permutation in its bitmask,
    so even a block of identical customers needs only a few entries. ``n`` counts the bucket's
    scores per permutation.
    """
    values, ranks = np.unique(scores, return_inverse=True)
    ties = np.stack(
        [np.bincount(row, minlength=len(values)).astype(np.uint32) for row in ranks]
    )
    bits = np.arange(len(ties), dtype=np.uint32)[:, None]
    max_ties = ties.max(axis=0)
    masks = np.zeros(
        (len(values), int(max_ties.max(initial=0)).bit_length()), np.uint32
    )
    for power in range(masks.shape[1]):
        frequent = np.flatnonzero(max_ties >> power)
        masks[frequent, power] = np.bitwise_or.reduce(
            (ties.take(frequent, axis=1) >> power & 1) << bits
        )
    entries, powers = np.nonzero(masks)

    starts = np.setdiff1d(np.append(np.searchsorted(values, edges), 0), len(values))
    bounds = np.searchsorted(entries, np.append(starts, len(values)))
    counts = np.add.reduceat(ties, starts, axis=1, dtype=np.int64).T.ravel()
    return pa.record_batch(
        {
            **{name: np.full(len(starts), label) for name, label in labels.items()},
            "band": np.searchsorted(edges, values[starts], side="right"),
            "n": pa.FixedSizeListArray.from_arrays(counts, len(ties)).cast(
                pa.list_(pa.int64())
            ),
            "scores": _pack(values[entries], bounds),
            "masks": _pack(masks[entries, powers], bounds),
            "powers": _pack(powers.astype(np.uint8), bounds),
        }
    )


@dataclass(frozen=True)
class _PermutationBatch:
    """The permutations evaluated in one pass.

    ``coded`` maps each low-cardinality predictor to its sorted distinct contributions.
    """

    size: int
    block_rows: int
    seed: int
    repeats: Sequence[int]
    coded: dict[int, np.ndarray]
    intercept: float

    @cached_property
    def _code_places(self) -> dict[int, tuple[str, int, int]]:
        """The record field, bit shift and bitmask of each encoded predictor's code."""
        layout, used_bits = {}, []
        for slot in sorted(self.coded, key=lambda slot: -len(self.coded[slot])):
            bits = (len(self.coded[slot]) - 1).bit_length()
            if min(used_bits, default=math.inf) + bits > 32:
                used_bits.append(0)
            word = used_bits.index(min(used_bits))
            layout[slot] = f"codes_{word}", used_bits[word], (1 << bits) - 1
            used_bits[word] += bits
        return layout

    @property
    def _card(self) -> np.dtype:
        code_fields = sorted(
            {(word, "u4") for word, _, _ in self._code_places.values()}
        )
        raw_fields = [
            (f"{slot}", "f8")
            for slot in range(len(PREDICTORS))
            if slot not in self.coded
        ]
        return np.dtype(
            [("seat", "u4"), ("churn_flag", "u1"), *code_fields, *raw_fields]
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each batch's packed records for all permutations, grouped by target block."""
        permutations = [
            RandomPermutation(self.size, self.seed, repeat) for repeat in self.repeats
        ]
        for batch in batches:
            encoded, positions = (
                np.zeros(len(batch), self._card),
                batch["position"].to_numpy(),
            )
            encoded["churn_flag"] = batch["churn_flag"].to_numpy()
            for slot, contribs in enumerate(_to_contribution_matrix(batch)):
                if slot in self.coded:
                    word, shift, _ = self._code_places[slot]
                    encoded[word] |= (
                        np.searchsorted(self.coded[slot], contribs).astype("u4")
                        << shift
                    )
                else:
                    encoded[f"{slot}"] = contribs
            targets = np.column_stack(
                [positions, *(permute(positions) for permute in permutations)]
            )
            blocks, offsets = np.divmod(targets.ravel(), self.block_rows)
            by_block = np.argsort(blocks, kind="stable")
            source_rows, permutation_ids = np.divmod(by_block, targets.shape[1])
            records = encoded.take(source_rows)
            records["seat"] = permutation_ids * self.block_rows + offsets[by_block]
            blocks, starts = np.unique(blocks[by_block], return_index=True)
            packed = _pack(records, np.append(starts, len(records)))
            yield pa.record_batch({"block": blocks, "cards": packed})

    def rescore(self, block: pa.Table, edges: np.ndarray) -> pa.Table:
        """Score a block's customers for every predictor and permutation."""
        records = _unpack(block["cards"], self._card)
        records = records.take(np.argsort(records["seat"])).reshape(
            len(self.repeats) + 1, -1
        )

        def decode_contribs(encoded: np.ndarray, slot: int) -> np.ndarray:
            if slot not in self.coded:
                return encoded[f"{slot}"]
            word, shift, mask = self._code_places[slot]
            return self.coded[slot].take(encoded[word] >> shift & mask)

        baseline = np.stack(
            [decode_contribs(records[0], slot) for slot in range(len(PREDICTORS))]
        )
        batches = []
        for slot, partial_log_odds in enumerate(
            self.intercept + _sum_other_contributions(baseline)
        ):
            scores = _to_probabilities(
                partial_log_odds + decode_contribs(records, slot)
            )
            for flag in (0, 1):
                class_scores = np.compress(
                    records[0]["churn_flag"] == flag, scores, axis=1
                )
                batches.append(
                    _bucket_scores(
                        class_scores, edges[slot], slot=slot, churn_flag=flag
                    )
                )
        return pa.Table.from_batches(batches).combine_chunks()


def _sum_precision(
    band: pa.Table, higher_counts: pa.Table, num_permutations: int
) -> pa.Table:
    """Sum the precision at each churner's score threshold in a bucket, per permutation."""
    by_class = [band.filter(pc.equal(band["churn_flag"], flag)) for flag in (0, 1)]
    thresholds = np.unique(_unpack(by_class[1]["scores"], np.float64))
    offsets = {
        row["deal"]: (row["churners"], row["customers"])
        for row in higher_counts.to_pylist()
    }

    def count_newly_flagged(table: pa.Table) -> Iterator[np.ndarray]:
        """Yield, per permutation, the count newly flagged at each threshold, highest first."""
        bins = np.searchsorted(
            thresholds, _unpack(table["scores"], np.float64), side="right"
        )
        masks = _unpack(table["masks"], np.uint32)
        counts = 2.0 ** _unpack(table["powers"], np.uint8)
        for permutation_id in range(num_permutations):
            yield np.bincount(
                bins, counts * (masks >> permutation_id & 1), len(thresholds) + 1
            )[:0:-1]

    sums = []
    for permutation_id, (non_churners, churners) in enumerate(
        zip(*map(count_newly_flagged, by_class))
    ):
        true_positives, flagged = offsets.get(permutation_id, (0, 0))
        steps = np.flatnonzero(churners > 0)
        flagged += (churners + non_churners).cumsum()[steps]
        true_positives += churners[steps].cumsum()
        sums.append(float((churners[steps] * (true_positives / flagged)).sum()))
    return pa.table(
        {
            "slot": pa.repeat(band["slot"][0], num_permutations),
            "deal": range(num_permutations),
            "sum": sums,
        }
    )


def _compute_bucket_edges(
    customers: DataFrame, intercept: float, num_buckets: int
) -> np.ndarray:
    """Estimate quantiles of each predictor's permuted scores. They affect only load balancing."""
    if num_buckets == 1:
        return np.empty((len(PREDICTORS), 0))
    sample = customers.filter(col("position") < num_buckets * PILOT_ROWS_PER_BAND)
    contribs = _to_contribution_matrix(sample.toArrow().sort_by("position"))
    scores = _to_probabilities(
        intercept + _sum_other_contributions(contribs) + np.roll(contribs, 1, axis=1)
    )
    return np.quantile(
        scores, np.arange(1, num_buckets) / num_buckets, axis=1, method="lower"
    ).T


def _code_books(customers: DataFrame) -> dict[int, np.ndarray]:
    """Return the sorted distinct contributions of each predictor with at most ``MAX_CODES``."""
    contribs = materialize(
        customers.selectExpr("posexplode(shares) AS (slot, share)").distinct()
    )
    encodable = [
        slot
        for slot, count in contribs.groupBy("slot").count().collect()
        if count <= MAX_CODES
    ]
    slots, values = map(
        np.array, contribs.filter(col("slot").isin(encodable)).toArrow().columns
    )
    return {slot: np.sort(values[slots == slot]) for slot in sorted(encodable)}


def _count_in_higher_buckets(bucketed_scores: DataFrame) -> DataFrame:
    """Count ``churners`` and ``customers`` above each bucket, per predictor and permutation."""
    descending = Window.partitionBy("slot", "deal").orderBy(desc("band"))
    preceding = descending.rowsBetween(Window.unboundedPreceding, -1)
    counts = bucketed_scores.selectExpr(
        *_BAND, "churn_flag", "posexplode(n) AS (deal, n)"
    )
    return counts.groupBy(*_BAND, "deal").agg(
        zeroifnull(F.sum(expr("sum(n * churn_flag)")).over(preceding)).alias(
            "churners"
        ),
        zeroifnull(F.sum(F.sum("n")).over(preceding)).alias("customers"),
    )


def _compute_permutation_losses(
    bucketed_scores: DataFrame,
    num_permutations: int,
    num_buckets: int,
    num_churners: int,
) -> DataFrame:
    """Compute the ``baseline`` average precision and the ``loss`` per predictor and repeat."""
    if num_buckets == 1:
        higher_counts = create_constant_table(bucketed_scores.sparkSession, [], _ABOVE)
    else:
        bucketed_scores = materialize(bucketed_scores)
        higher_counts = _count_in_higher_buckets(bucketed_scores)
    baseline = F.max(expr("if(deal = 0, pr_auc, NULL)")).over(
        Window.partitionBy("slot")
    )
    return materialize(
        bucketed_scores.drop("n")
        .groupBy(*_BAND)
        .cogroup(higher_counts.groupBy(*_BAND))
        .applyInArrow(
            lambda left, right: _sum_precision(left, right, num_permutations),
            "slot long, deal long, sum double",
        )
        .groupBy("slot", "deal")
        .agg(*named_columns(pr_auc=f"try_divide(sum(sum), {num_churners})"))
        .withColumn("baseline", baseline)
        .filter("deal > 0 AND pr_auc IS NOT NULL")
        # Buckets are summed in no fixed order; round so floating-point noise is not seen as a loss.
        .withColumn("loss", expr("round(baseline - pr_auc, 13)"))
    )


def permutation_importance(
    model: LogisticModel,
    holdout: DataFrame,
    repeats: int = REPEATS,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
    band_rows: int = BAND_ROWS,
    pass_rows: int = PASS_ROWS,
) -> DataFrame:
    """Return each predictor's mean loss and its spread over ``repeats`` independent permutations.

    ``block_rows`` and ``band_rows`` limit memory per task. Repeats are batched into one pass only
    while their permuted copies fit within ``pass_rows``. None of the three affects the result. If
    the holdout has no churners, average precision is undefined and the result is empty.
    """
    if repeats < 1:
        raise ValueError("at least one repeat is needed")
    require_columns(
        holdout, ["customer_id", "churn_flag", *model.features], "shuffling"
    )
    sc = holdout.sparkSession.sparkContext
    effects = ", ".join(map(model.effect, PREDICTORS))
    contribs = holdout.selectExpr(
        "customer_id", "churn_flag", f"array({effects}) AS shares"
    )
    customers = materialize(
        add_shuffled_positions(contribs, "customer_id", seed).select(
            "position", "churn_flag", "shares"
        )
    )
    size, num_churners = customers.selectExpr(
        "count(*)", "count_if(churn_flag = 1)"
    ).first()
    block_rows = min(block_rows, size // sc.defaultParallelism + 1)
    repeats_per_pass = min(max(pass_rows // max(size, 1), 1), repeats, _MASK_BITS - 1)
    num_buckets = min(
        max(math.ceil(size * (repeats_per_pass + 1) / band_rows), 1), MAX_BANDS
    )
    edges = sc.broadcast(_compute_bucket_edges(customers, model.intercept, num_buckets))
    codebooks = _code_books(customers)

    def compute_pass_losses(repeat_ids: Sequence[int]) -> DataFrame:
        permutations = _PermutationBatch(
            size, block_rows, seed, repeat_ids, codebooks, model.intercept
        )
        bucketed_scores = (
            customers.mapInArrow(
                lambda batches: permutations.deal(batches), "block long, cards binary"
            )
            .withColumn("block", col("block").cast("int"))
            .repartitionById(size // block_rows + 1, "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: permutations.rescore(block, edges.value), _PIECES
            )
        )
        return _compute_permutation_losses(
            bucketed_scores, len(repeat_ids) + 1, num_buckets, num_churners
        )

    losses = union_tables(
        map(compute_pass_losses, batched(range(repeats), repeats_per_pass))
    )
    return losses.groupBy(
        *named_columns(feature=f"array({sql_literals(PREDICTORS)})[slot]")
    ).agg(
        *named_columns(
            baseline_pr_auc="max(baseline)",
            importance_mean="avg(loss)",
            importance_std="stddev_pop(loss)",
            positive_repeats="count_if(loss > 0)",
            ci_lower="importance_mean - 1.96D * importance_std",
            ci_upper="importance_mean + 1.96D * importance_std",
        )
    )
