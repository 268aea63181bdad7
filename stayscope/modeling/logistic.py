"""The logistic churn model: fitted on Spark, stored as a table of terms, scored as SQL."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stayscope.checks import DataCheckError, require_columns
from stayscope.functions.sql import (
    MAX_INLINE_LABELS,
    literal,
    sql_literals,
    lookup_by_label,
    sigmoid,
    translate,
)
from stayscope.modeling.encoding import (
    TERM_SCHEMA,
    Encoding,
    Term,
    group_by_feature,
    collect_terms,
    with_feature_vector,
)
from stayscope.modeling.newton import START_ROWS, newton_fit, starting_point
from stayscope.modeling.packed import (
    Design,
    PackedCustomers,
    label_values,
    number_values,
    pack_customers,
)
from stayscope.operators.reshape import create_constant_table
from stayscope.storage import staged

TOLERANCE = 1e-5
MAX_ITERATIONS = 500

COEFFICIENT_READINGS = (
    "coefficient",
    "exp(coefficient) AS odds_multiplier",
    "if(coefficient > 0, 'raises', 'lowers') AS direction",
)

_INTERCEPT = Term("intercept", "intercept", "", "", 1.0, 0.0, 1.0)
_UNITS = {"intercept": None, "numeric": "standard deviation", "level": "label present"}


def _balanced_sum_sql(exprs: list[str]) -> str:
    """Build a balanced SQL sum, which keeps the expression tree shallow even with many terms."""
    if len(exprs) <= 1:
        return exprs[0] if exprs else "0D"
    return f"({_balanced_sum_sql(exprs[: len(exprs) // 2])} + {_balanced_sum_sql(exprs[len(exprs) // 2 :])})"


def _compute_category_effects(
    levels: Mapping[Term, float],
) -> tuple[dict[str, float], float, float]:
    """Sum a feature's weighted indicators exactly for each category, unseen values and nulls."""
    unseen_effect = sum(
        Fraction(weight * term.value_at(0)) for term, weight in levels.items()
    )
    effects = defaultdict(lambda: unseen_effect)
    for term, weight in levels.items():
        present, absent = (Fraction(weight * term.value_at(x)) for x in (1, 0))
        effects[term.level] += present - absent
    null_effect = math.fsum(
        weight * term.value_at(term.if_null) for term, weight in levels.items()
    )
    return (
        {level: float(effect) for level, effect in effects.items()},
        float(unseen_effect),
        null_effect,
    )


@dataclass(frozen=True)
class LogisticModel:
    """The log-odds of churn are ``intercept`` plus each term's value times its coefficient."""

    name: ClassVar[str] = "logistic"
    intercept: float
    coefficients: Mapping[Term, float]

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        """Load a table of terms with a ``coefficient`` column and one row of kind 'intercept'."""
        rows = collect_terms(table)
        intercepts = [row.coefficient for row in rows if row.kind == "intercept"]
        if len(intercepts) != 1:
            raise DataCheckError("a logistic model has exactly one intercept")
        terms = {
            Term.from_row(row): row.coefficient
            for row in rows
            if row.kind != "intercept"
        }
        return cls(intercepts[0], terms)

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = {_INTERCEPT: self.intercept, **self.coefficients}
        rows = ((*astuple(term), coefficient) for term, coefficient in terms.items())
        return create_constant_table(spark, rows, f"{TERM_SCHEMA}, coefficient double")

    def save(self, spark: SparkSession, folder: str) -> None:
        terms_df = self.to_table(spark).withColumn("model", lit(self.name))
        with staged(spark, folder) as staging_dir:
            terms_df.write.parquet(f"{staging_dir}/terms")

    @property
    def features(self) -> list[str]:
        """The sorted names of the features that the model uses."""
        return sorted({term.feature for term in self.coefficients})

    def terms_of(self, feature: str) -> dict[Term, float]:
        return {
            t: weight for t, weight in self.coefficients.items() if t.feature == feature
        }

    def effect(self, feature: str, source: str | None = None) -> str:
        """Build SQL for a feature's log-odds contribution, using ``source`` as input if given."""
        terms = self.terms_of(feature)
        if any(term.kind == "level" for term in terms):
            return lookup_by_label(source or feature, *_compute_category_effects(terms))
        return _balanced_sum_sql(
            [f"({literal(weight)} * {t.value(source)})" for t, weight in terms.items()]
        )

    def log_odds(self) -> str:
        return _balanced_sum_sql(
            [literal(self.intercept), *map(self.effect, self.features)]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``probability`` without a join or shuffle; supports streaming."""
        require_columns(df, self.features, "scoring")
        log_odds_df = df.withColumn("log_odds", expr(self.log_odds()))
        return log_odds_df.withColumn("probability", expr(sigmoid("log_odds")))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the terms ranked by absolute coefficient, plus the unranked intercept.

        An odds multiplier applies per standard deviation of a numeric feature, or when a category
        is present.
        """
        ranked = sorted(
            self.coefficients.items(),
            key=lambda t: (-abs(t[1]), t[0].feature, t[0].level),
        )
        rows = [
            (t.feature, t.level, c, rank) for rank, (t, c) in enumerate(ranked, start=1)
        ]
        ranked_df = create_constant_table(
            spark,
            [*rows, ("intercept", "", self.intercept, None)],
            "feature string, level string, coefficient double, importance_rank int",
        )
        units = {t.feature: _UNITS[t.kind] for t in [_INTERCEPT, *self.coefficients]}
        return ranked_df.selectExpr(
            "feature",
            "level",
            *COEFFICIENT_READINGS,
            "importance_rank",
            "abs(coefficient) AS absolute_coefficient",
            f"{translate('feature', units)} AS unit",
        )


def _build_helmert_contrasts(levels: Sequence[Term]) -> np.ndarray:
    """Build orthonormal Helmert contrasts for up to the first ``MAX_INLINE_LABELS`` levels.

    Each level is contrasted with those before it. If there are more levels, the sum of the leading
    indicators is no longer constant and is added as the last column.
    """
    num_inline = min(len(levels), MAX_INLINE_LABELS)
    matrix = np.triu(
        np.ones(
            (num_inline, num_inline if len(levels) > num_inline else num_inline - 1)
        )
    )
    matrix[range(1, num_inline), range(num_inline - 1)] = -np.arange(1, num_inline)
    return matrix / np.linalg.norm(matrix, axis=0)


def _contrast_values_sql(levels: Sequence[Term]) -> str:
    """Build SQL that selects the contrast matrix row for a training customer's level."""
    contrasts = _build_helmert_contrasts(levels)
    *rows, zeros = (
        f"array({sql_literals(row)})"
        for row in [*contrasts, np.zeros(contrasts.shape[1])]
    )
    null_row = next((row for term, row in zip(levels, rows) if term.if_null), zeros)
    feature = levels[0].feature
    branches = (
        f"WHEN {feature} = {literal(t.level)} THEN {row}"
        for t, row in zip(levels, rows)
    )
    return f"CASE {' '.join(branches)} WHEN {feature} IS NULL THEN {null_row} ELSE {zeros} END"


def _fit_sparse(examples: DataFrame, size: int) -> np.ndarray | None:
    """Fit like ``newton_fit``, but with Spark ML's L-BFGS, which avoids building the Hessian."""
    model = LogisticRegression(
        labelCol="churn_flag",
        family="binomial",
        regParam=1 / size,  # Spark ML averages the loss instead of summing it.
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(examples.select("churn_flag", "features"))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        return None
    return np.append(model.intercept, model.coefficients.toArray())


def _make_term_extractor(terms: Sequence[Term]) -> Callable:
    """Build the ``Design`` extractor for a feature's single term or contrast-coded levels."""
    first = terms[0]
    if first.kind == "numeric":
        return partial(
            number_values, first.feature, first.if_null, first.center, first.scale
        )
    contrasts = _build_helmert_contrasts(terms) if len(terms) > 1 else np.ones((1, 1))
    values = {term.level: row for term, row in zip(terms, contrasts)}
    return partial(
        label_values,
        first.feature,
        values | {None: [t.if_null for t in terms] @ contrasts},
    )


def _fit_dense(
    packed: PackedCustomers,
    groups: Sequence[Sequence[Term]],
    num_columns: int,
    size: int,
) -> np.ndarray | None:
    """Run ``newton_fit``, warm-started from a fit on customers sampled by hashed id."""
    design = Design(list(map(_make_term_extractor, groups)), packed.held_out)
    initial_weights = starting_point(
        design.sample(packed.blocks, START_ROWS, size), num_columns
    )
    return newton_fit(packed.blocks, initial_weights, MAX_ITERATIONS, design.examples)


def fit_logistic(
    training: DataFrame, encoding: Encoding, packed: PackedCustomers | None = None
) -> LogisticModel:
    """Fit an L2-regularised logistic regression with an unpenalised intercept.

    The objective is the summed log loss plus half the sum of squared coefficients.

    ``encoding`` must have been fitted on ``training``. A feature's one-hot indicators then sum to
    1 and are collinear with the intercept, which would stall the optimiser. Its most frequent
    levels are therefore rotated into contrasts, which changes neither the penalty nor the optimum,
    and any rare levels stay sparse. Without rare levels, the vectors are short enough for Newton's
    method. Raises ``DataCheckError`` if the fit does not converge.

    If ``packed`` already holds the customers of ``training``, Newton's method reuses its blocks.
    """
    groups = group_by_feature(
        sorted(encoding, key=lambda term: -encoding[term])
    ).values()
    single_terms = [terms[0] for terms in groups if len(terms) == 1]
    one_hot_groups = [terms for terms in groups if len(terms) > 1]
    rare_groups = [
        levels[MAX_INLINE_LABELS:]
        for levels in one_hot_groups
        if len(levels) > MAX_INLINE_LABELS
    ]

    offsets = np.cumsum(
        [
            len(single_terms),
            *(_build_helmert_contrasts(levels).shape[1] for levels in one_hot_groups),
        ]
    )
    num_columns = int(offsets[-1])
    num_rows = max(encoding.values())
    if rare_groups:
        exprs = [
            f"array({', '.join(t.value() for t in single_terms)})",
            *map(_contrast_values_sql, one_hot_groups),
        ]
        examples = with_feature_vector(
            training, f"concat({', '.join(exprs)})", num_columns, rare_groups
        )
        solution = _fit_sparse(examples, num_rows)
    else:
        ordered_groups = [*([term] for term in single_terms), *one_hot_groups]
        solution = _fit_dense(
            packed or pack_customers(training), ordered_groups, num_columns, num_rows
        )
    if solution is None:
        raise DataCheckError(
            f"the logistic fit did not converge in {MAX_ITERATIONS} iterations"
        )

    single_weights, *contrast_weights, rare_weights = np.split(solution[1:], offsets)
    coefficients = dict(
        zip(
            chain(single_terms, *rare_groups),
            [*single_weights.tolist(), *rare_weights.tolist()],
        )
    )
    for levels, weights in zip(one_hot_groups, contrast_weights):
        coefficients.update(
            zip(levels, (_build_helmert_contrasts(levels) @ weights).tolist())
        )
    return LogisticModel(
        float(solution[0]), {term: coefficients[term] for term in encoding}
    )
