"""Sample a corpus so that its tokens meet target shares in several dimensions at once.

Iterative proportional fitting (raking) calibrates one sampling probability per cell, a combination
of levels such as source, language and topic. Documents are then sampled by a hash of their id.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    signum,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stayscope.llm.frames import BROADCAST_BYTES, SALTS, salted_left_join
from stayscope.storage import materialize

# Cell tables up to this estimated size are raked on the driver, and larger ones in Spark.
LOCAL_BYTES = 64 << 20
# A dimension's residual is its total absolute error as a fraction of the token budget. Raking stops
# once all are within tolerance, or the largest improves by under MIN_PROGRESS in PATIENCE iterations.
TOLERANCE = 1e-9
PATIENCE = 50
MIN_PROGRESS = 0.01
HARMLESS_GAP = 1e-3


@dataclass(frozen=True)
class Weights:
    """Relative target shares of a column's values; null and unlisted values share ``rest``."""

    shares: Mapping[str, float]
    rest: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= share < math.inf for share in [self.rest, *self.shares.values()]
        ):
            raise ValueError("target shares must be finite and not negative")

    def level(self, column: Column) -> Column:
        """Return the value as a string if it is listed in ``shares``, otherwise null."""
        value = column.cast("string")
        return when(value.isin([str(key) for key in self.shares]), value)

    def with_shares(self, token_counts: DataFrame) -> DataFrame:
        """Add ``share`` to a ``value, tokens`` table, plus rows for any missing listed values."""
        share_table = pa.table(
            {
                "value": pa.array([None, *map(str, self.shares)], pa.string()),
                "tokens": np.zeros(len(self.shares) + 1),
                "share": np.array([self.rest, *self.shares.values()], float),
            }
        )
        combined = token_counts.withColumn("share", lit(0.0)).unionByName(
            token_counts.sparkSession.createDataFrame(share_table)
        )
        return (
            combined.groupBy("value")
            .sum("tokens", "share")
            .toDF("value", "tokens", "share")
        )


@dataclass(frozen=True)
class TemperedShares:
    """Shares proportional to ``tokens ** exponent``: 1 preserves the mix, 0 makes it uniform.

    By default every value, including null, gets its own share. Set ``levels`` to keep only the top
    N values by token count separate; all other values and null are then pooled into one share.
    """

    exponent: float
    levels: int | None = None

    def resolve(self, totals: DataFrame, column: Column) -> "Weights | Tempered":
        if self.levels is None:
            return self
        by_value = totals.groupBy(column.alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        top_values = dict(
            by_value.dropna().orderBy(desc("tokens"), "value").take(self.levels)
        )
        other_tokens = (totals.agg(F.sum("tokens")).first()[0] or 0) - sum(
            top_values.values()
        )
        shares = {value: tokens**self.exponent for value, tokens in top_values.items()}
        return Weights(shares, other_tokens**self.exponent if other_tokens else 0.0)

    def level(self, column: Column) -> Column:
        """Return the value as a string."""
        return column.cast("string")

    def with_shares(self, token_counts: DataFrame) -> DataFrame:
        """Add ``share`` to a ``value, tokens`` table."""
        return token_counts.withColumn(
            "share", F.pow("tokens", lit(float(self.exponent)))
        )


BALANCED = {
    "source": TemperedShares(0.0),
    "lang": TemperedShares(0.5),
    "topic": TemperedShares(1.0),
}


class UnmetTargets(UserWarning):
    """Raking stalled before reaching its targets because no sample can satisfy all of them."""


def _has_converged(residuals: Sequence[float]) -> bool:
    """Return whether the per-iteration residuals have reached the tolerance or stopped improving."""
    stalled = (
        len(residuals) > PATIENCE
        and residuals[-1] > (1 - MIN_PROGRESS) * residuals[-1 - PATIENCE]
    )
    return bool(residuals) and (residuals[-1] <= TOLERANCE or stalled)


def _allocate_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Split ``budget`` by ``shares``, capping levels at ``available`` and reallocating the excess."""
    allocation = np.zeros(len(shares))
    uncapped = available > 0
    while uncapped.any():
        remaining = budget - allocation[~uncapped].sum()
        allocation[uncapped] = remaining * shares[uncapped] / shares[uncapped].sum()
        over_capacity = allocation > available
        if not over_capacity.any():
            break
        allocation[over_capacity] = available[over_capacity]
        uncapped &= ~over_capacity
    return allocation


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    budget: float,
) -> tuple[np.ndarray, float]:
    """Fit per-cell sampling probabilities to ``shares``; return them and the largest residual.

    ``tokens`` gives each cell's token count and ``levels`` its level per dimension. Probabilities
    are capped at 1, so unsaturated cells compensate for saturated ones. If targets conflict, the
    first takes precedence.
    """
    eligible = np.all(
        [share[level] > 0 for level, share in zip(levels, shares)], axis=0
    )
    margins = [
        (
            level,
            _allocate_budget(
                share, np.bincount(level, tokens * eligible, len(share)), budget
            ),
        )
        for level, share in zip(levels, shares)
    ]
    rates = eligible * budget / max(tokens.sum(), 1)

    def evaluate_margin(
        level: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, float]:
        expected = np.bincount(level, tokens * np.minimum(rates, 1), len(target))
        factors = np.divide(
            target, expected, out=np.ones(len(target)), where=expected > 0
        )
        return factors, float(np.abs(expected - target).sum() / (budget or 1))

    residuals = []
    while not _has_converged(residuals):
        residuals.append(0.0)
        for level, target in reversed(margins):
            factors, residual = evaluate_margin(level, target)
            rates, residuals[-1] = np.minimum(
                rates * factors[level], 1 / TOLERANCE
            ), max(residuals[-1], residual)
    return np.minimum(rates, 1), max(evaluate_margin(*margin)[1] for margin in margins)


def _rake_in_memory(
    cells: DataFrame, margins: Sequence[DataFrame], budget: float
) -> tuple[DataFrame, float]:
    """Add each cell's ``probability``, given one ``value, tokens, share`` table per dimension."""
    table, levels, shares = cells.toArrow(), [], []
    for dim, margin in enumerate(df.toArrow() for df in margins):
        values = pc.list_element(table["cell"], dim)
        levels.append(pc.index_in(values, margin["value"].combine_chunks()).to_numpy())
        shares.append(margin["share"].to_numpy())
    probabilities, residual = rake(table["tokens"].to_numpy(), levels, shares, budget)
    table = table.append_column("probability", pa.array(probabilities))
    return cells.sparkSession.createDataFrame(table), residual


def _estimate_table_bytes(values: Column) -> Column:
    """Estimate the in-memory size of a table keyed by the given string array column."""
    row_bytes = 32 + 16 * size(values) + octet_length(array_join(values, ""))
    return coalesce(F.sum(row_bytes), lit(0))


def _allocate_budget_in_spark(levels: DataFrame, budget: float) -> DataFrame:
    """Like ``_allocate_budget``: return ``level, wanted`` for a ``level, share, supply`` table."""
    levels, scale = materialize(levels), 0.0
    while True:
        is_capped = col("share") * scale > col("supply")
        capped_tokens, uncapped_shares = levels.agg(
            F.sum(when(is_capped, col("supply")).otherwise(0)),
            F.sum(when(~is_capped, col("share"))),
        ).first()
        if not uncapped_shares or (budget - capped_tokens) / uncapped_shares <= scale:
            return levels.select(
                "level", least(col("share") * scale, "supply").alias("wanted")
            )
        scale = (budget - capped_tokens) / uncapped_shares


def _rake_in_spark(
    cells: DataFrame, margins: Sequence[DataFrame], budget: float
) -> tuple[DataFrame, float]:
    """Implement ``rake`` with aggregations and joins, without collecting cells or levels."""
    # Wrap each value in an array to make the join key null-safe.
    shares = [
        margin.select(array("value").alias("level"), "share") for margin in margins
    ]
    can_broadcast = [
        df.agg(_estimate_table_bytes(col("level"))).first()[0] <= BROADCAST_BYTES
        for df in shares
    ]

    def join_on_level(df: DataFrame, dim: int, by_level: DataFrame) -> DataFrame:
        df = df.withColumn("level", F.slice("cell", dim + 1, 1))
        if can_broadcast[dim]:
            return df.join(broadcast(by_level), "level", "left")
        return salted_left_join(materialize(df), by_level, "level", spread_by="cell")

    def scale_rates(df: DataFrame, factor: Column) -> DataFrame:
        rate = least(col("rate") * coalesce(factor, lit(1.0)), lit(1 / TOLERANCE))
        return df.select("cell", "tokens", rate.alias("rate"))

    total_tokens = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("rate", lit(budget / max(total_tokens, 1)))
    for dim, share in enumerate(shares):
        cells = scale_rates(join_on_level(cells, dim, share), signum("share"))
    cells, targets = materialize(cells), []
    for dim, share in enumerate(shares):
        by_level = join_on_level(cells.filter("rate > 0"), dim, share).groupBy(
            "level", "share"
        )
        targets.append(
            _allocate_budget_in_spark(
                by_level.agg(F.sum("tokens").alias("supply")), budget
            )
        )

    def evaluate_margin(dim: int) -> tuple[DataFrame, float]:
        by_level = cells.groupBy(F.slice("cell", dim + 1, 1).alias("level"))
        expected = by_level.agg(expr("sum(tokens * least(rate, 1)) AS drawn"))
        totals = materialize(expected.join(targets[dim], "level"))
        return (
            totals,
            (totals.agg(expr("sum(abs(drawn - wanted))")).first()[0] or 0.0) / budget,
        )

    residuals, dims = [], range(len(margins))
    while not _has_converged(residuals):
        residuals.append(0.0)
        for dim in reversed(dims):
            totals, residual = evaluate_margin(dim)
            cells = scale_rates(
                join_on_level(cells, dim, totals), try_divide("wanted", "drawn")
            )
            residuals[-1] = max(residuals[-1], residual)
        cells = _materialize_without_stats(cells)
    fitted = cells.select(
        "cell", "tokens", least("rate", lit(1.0)).alias("probability")
    )
    return fitted, max(evaluate_margin(dim)[1] for dim in dims)


def _materialize_without_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and drop its size estimate, which blows up in iterative self-joins."""
    spark, jdf = df.sparkSession, materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _cell_key(
    targets: Mapping[str, Weights | TemperedShares], columns: Sequence[Column]
) -> Column:
    """Return a row's combination of levels as an array of strings."""
    return array(
        *(target.level(column) for target, column in zip(targets.values(), columns))
    )


def _build_margin_report(
    margins: Mapping[str, DataFrame], fitted: DataFrame, budget: float
) -> DataFrame:
    """Return the available, target and expected token counts per dimension and value."""
    dfs = []
    for dim, (name, margin) in enumerate(margins.items()):
        target = try_divide(budget * col("share"), margin.agg(F.sum("share")).scalar())
        expected = col("tokens") * col("probability")
        dfs += [
            margin.select(lit(name), "value", "tokens", zeroifnull(target), lit(0.0)),
            fitted.select(lit(name), col("cell")[dim], lit(0.0), lit(0.0), expected),
        ]
    key_cols = ["dimension", "value"]
    sum_cols = ["tokens", "target_tokens", "expected_tokens"]
    combined = reduce(DataFrame.union, dfs).toDF(*key_cols, *sum_cols)
    return combined.groupBy(key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted data mixture: per-cell sampling ``probabilities`` and the resulting ``margins``.

    For each ``dimension`` and ``value`` (null for pooled values), ``margins`` has the available
    ``tokens``, the ``target_tokens`` and the ``expected_tokens``, which exposes infeasible targets.
    ``residual`` is the worst dimension's deviation from what it could achieve if fitted alone, as a
    fraction of the sample's tokens; it is about 0 if the targets do not conflict.
    """

    targets: Mapping[str, Weights | TemperedShares]
    tokens_col: str
    probabilities: DataFrame
    margins: DataFrame
    residual: float
    cell_bytes: int

    def sample(
        self, documents: DataFrame, seed: int = 42, id_col: str = "doc_id"
    ) -> DataFrame:
        """Return the sampled rows with all their columns, adding or replacing ``probability``.

        The random draw depends only on the seed and the id, so it is deterministic and the same for
        rows that share an id. Rows with a null id are hashed by all their string columns, and rows
        without tokens are never sampled. The corpus is shuffled only if the cell table is too large
        to broadcast, in which case the join is salted to spread large cells across tasks.
        """
        documents = documents.drop("probability")
        cell = _cell_key(self.targets, [documents[name] for name in self.targets])
        string_cols = [
            documents[f"`{name}`"]
            for name, dtype in documents.dtypes
            if dtype == "string"
        ]
        fallback_id = when(
            documents[id_col].isNull(), xxhash64(lit(seed), *string_cols)
        )
        row_hash = xxhash64(lit(seed), documents[id_col], fallback_id)
        eligible = documents.filter(documents[self.tokens_col] > 0)
        if self.cell_bytes <= BROADCAST_BYTES:
            key = cell
            lookup = broadcast(self.probabilities.toDF("key", "probability"))
        else:
            key = struct(cell.alias("cell"), pmod(row_hash, lit(SALTS)).alias("salt"))
            keys = (
                eligible.select(key.alias("key")).distinct().select("key", "key.cell")
            )
            lookup = materialize(
                keys.join(self.probabilities, "cell").drop("cell")
            ).hint("merge")
        uniform_draw = shiftrightunsigned(row_hash, 11) / 2.0**53
        is_sampled = (key == lookup["key"]) & (uniform_draw < lookup["probability"])
        return eligible.join(lookup, is_sampled).drop(lookup["key"])


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, Weights | TemperedShares] = BALANCED,
    token_share: float = 0.5,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of all tokens and meet per-column ``targets``.

    Every row with a positive token count is counted, including duplicates. Sampling is without
    replacement: a value with too few tokens is taken in full, and the others cover the shortfall.
    Empty input gives an empty mixture. Every observed combination of levels is raked, regardless of
    cardinality.

    Conflicting targets emit an ``UnmetTargets`` warning, and the first one takes precedence.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("a mix needs a target and a token share above 0 and at most 1")
    values = array(*(documents[name].cast("string") for name in targets)).alias(
        "values"
    )
    eligible = documents.select(values, documents[tokens_col].alias("tokens")).filter(
        "tokens > 0"
    )
    totals = materialize(
        eligible.groupBy("values").agg(F.sum("tokens").alias("tokens"))
    )
    columns = [totals["values"][dim] for dim in range(len(targets))]
    targets = {
        name: (
            target.resolve(totals, column)
            if isinstance(target, TemperedShares)
            else target
        )
        for (name, target), column in zip(targets.items(), columns)
    }
    tokens = F.sum("tokens").cast("double").alias("tokens")
    cells = materialize(
        totals.groupBy(_cell_key(targets, columns).alias("cell")).agg(tokens)
    )
    margins = [
        target.with_shares(cells.groupBy(col("cell")[dim].alias("value")).agg(tokens))
        for dim, target in enumerate(targets.values())
    ]
    cell_bytes, total_tokens = cells.agg(
        _estimate_table_bytes(col("cell")), tokens
    ).first()
    budget = token_share * (total_tokens or 0.0)
    rake_fn = _rake_in_memory if cell_bytes <= LOCAL_BYTES else _rake_in_spark
    fitted, residual = rake_fn(cells, margins, budget)
    if residual > HARMLESS_GAP:
        message = f"the targets conflict and are missed by {residual:.1%} of the sample; see the margins"
        warnings.warn(message, UnmetTargets, stacklevel=2)
    report = _build_margin_report(dict(zip(targets, margins)), fitted, budget)
    return Mixture(
        targets,
        tokens_col,
        fitted.select("cell", "probability"),
        report,
        residual,
        cell_bytes,
    )
