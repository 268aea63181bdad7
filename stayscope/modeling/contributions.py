"""Feature contributions to a logistic score, relative to the average customer.

The model is additive in log-odds, so the decomposition into one contribution per predictor is
exact. Contributions describe the model and should not be interpreted as causal effects.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct

from stayscope.checks import DataCheckError, require_columns
from stayscope.functions.sql import literal, sql_literals, named_columns, sigmoid
from stayscope.modeling.encoding import Term, level_index, split_by_cardinality
from stayscope.modeling.logistic import COEFFICIENT_READINGS, LogisticModel
from stayscope.operators.campaign import assign_interventions
from stayscope.operators.reshape import create_constant_table
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.schema import PREDICTORS
from stayscope.storage import materialize

RECONSTRUCTION_TOLERANCE = 1e-10
# Contributions this close to zero are rounding noise and are not reported as factors.
NEGLIGIBLE_CONTRIBUTION = 1e-12

FACTOR_COLUMNS = (
    "factor_rank",
    "feature",
    "contribution",
    "effect",
    "odds_multiplier",
    "predicted_probability",
    "background_probability",
)

_SORTED_PREDICTORS = sorted(PREDICTORS)


def _top_factors(
    contributions: DataFrame, strength_template: str, count: int
) -> DataFrame:
    """Explode each row into its top ``count`` contributions, ranked by ``strength_template``.

    Ranking happens within each row, so explaining a whole portfolio needs no shuffle. Sorting
    plain numbers is fast; only ties need a second sort, which breaks them by feature name.
    """
    sort_keys = ", ".join(
        f"-({strength_template.format(f'c_{feature}')})"
        for feature in _SORTED_PREDICTORS
    )
    contribution_cols = ", ".join(f"c_{feature}" for feature in _SORTED_PREDICTORS)
    tiebreak_index = f"sort_array(arrays_zip(keys, sequence(0, {len(_SORTED_PREDICTORS) - 1})))[slot].`1`"
    first_match_index = (
        "if(key = get(ordered, slot - 1), NULL, int(array_position(keys, key)) - 1)"
    )
    return (
        contributions.selectExpr(
            "*", f"array({sort_keys}) AS keys", "sort_array(keys) AS ordered"
        )
        .selectExpr("*", f"array({contribution_cols}) AS amounts")
        .selectExpr("*", f"posexplode(slice(ordered, 1, {count})) AS (slot, key)")
        .selectExpr("*", f"coalesce({first_match_index}, {tiebreak_index}) AS place")
        .selectExpr(
            *contributions.columns,
            "slot + 1 AS factor_rank",
            f"array({sql_literals(_SORTED_PREDICTORS)})[place] AS feature",
            "-key AS strength",
            "amounts[place] AS contribution",
            "if(contribution > 0, 'raises', 'lowers') AS effect",
            "exp(contribution) AS odds_multiplier",
        )
    )


def _level_means(background: DataFrame, levels: list[Term]) -> dict[Term, float | None]:
    """Compute a high-cardinality predictor's indicator means from a single count by category."""
    counts = dict(
        background.groupBy(expr(level_index(levels, if_null=-1))).count().collect()
    )
    total = sum(counts.values())
    null_count = counts.get(-1, 0)
    level_counts = {
        term.level: counts.get(index, 0) for index, term in enumerate(levels)
    }
    return {
        term: (
            term.value_at(
                (level_counts[term.level] + null_count * term.if_null) / total
            )
            if total
            else None
        )
        for term in levels
    }


@dataclass(frozen=True)
class Explainer:
    """A model and the mean value of each of its terms over a background population."""

    model: LogisticModel
    means: Mapping[Term, float | None]

    @classmethod
    def fit(cls, model: LogisticModel, background: DataFrame) -> "Explainer":
        """Compute the background means once, so later explanations need no shuffle."""
        if not isinstance(model, LogisticModel):
            raise DataCheckError(
                "only a logistic model can be split into exact contributions"
            )
        require_columns(background, model.features, "explaining")

        def mean_sql(term: Term) -> str:
            x = term.raw()
            # Long sums accumulate rounding error; clamp so a constant predictor contributes exactly 0.
            clamped = f"least(greatest(avg({x}), min({x})), max({x}))"
            return term.scaled(clamped if term.kind == "numeric" else f"avg({x})")

        low_cardinality, high_cardinality = split_by_cardinality(model.coefficients)
        means = dict(
            zip(
                low_cardinality,
                background.selectExpr(
                    *map(mean_sql, low_cardinality), "count(*)"
                ).first(),
            )
        )
        for levels in high_cardinality:
            means |= _level_means(background, levels)
        return cls(model, means)

    def _mean_effect(self, terms: Mapping[Term, float], intercept: float = 0.0) -> str:
        if any(self.means[term] is None for term in terms):
            return "double(NULL)"
        return literal(
            intercept + math.fsum(self.means[t] * weight for t, weight in terms.items())
        )

    def background_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms and their background means, largest absolute coefficient first."""
        ranked = sorted(
            self.model.coefficients.items(), key=lambda t: (-abs(t[1]), t[0].term)
        )
        return create_constant_table(
            spark,
            (
                (t.term, t.feature, c, rank, self.means[t])
                for rank, (t, c) in enumerate(ranked, 1)
            ),
            "term string, feature string, coefficient double, strength_rank int, "
            "background_mean double",
        ).selectExpr(
            "term", "feature", *COEFFICIENT_READINGS, "strength_rank", "background_mean"
        )

    def contributions(self, df: DataFrame, verify: bool = False) -> DataFrame:
        """Add ``predicted_probability``, ``background_probability`` and ``c_<predictor>`` columns.

        With ``verify``, the job fails if a row's contributions do not reconstruct its probability.
        """
        base_log_odds = self._mean_effect(self.model.coefficients, self.model.intercept)
        contribution_exprs = {
            f"c_{feature}": (
                f"{self.model.effect(feature)} - {self._mean_effect(self.model.terms_of(feature))}"
            )
            for feature in PREDICTORS
        }
        reconstructed = sigmoid(" + ".join([base_log_odds, *contribution_exprs]))
        verified_probability = (
            f"if(abs({reconstructed} - probability) > {literal(RECONSTRUCTION_TOLERANCE)}, "
            "raise_error('the contributions do not add up to the score'), probability)"
        )
        return (
            self.model.score(df)
            .select("*", *named_columns(**contribution_exprs))
            .selectExpr(
                *df.columns,
                f"{verified_probability if verify else 'probability'} AS predicted_probability",
                f"{sigmoid(base_log_odds)} AS background_probability",
                *contribution_exprs,
            )
        )

    def strongest_factors(self, df: DataFrame, count: int = 8) -> DataFrame:
        """Return each row's top ``count`` contributions by magnitude, one per output row."""
        factors = _top_factors(self.contributions(df), "abs({})", count)
        return factors.selectExpr(*df.columns, *FACTOR_COLUMNS)

    def factors_each_way(self, df: DataFrame, count: int = 3) -> DataFrame:
        """Return up to ``count`` factors that raise and ``count`` that lower each row's risk."""
        by_direction = self.contributions(df).selectExpr(
            "*", "explode(array(1D, -1D)) AS way"
        )
        factors = _top_factors(by_direction, "way * {}", count).filter(
            col("strength") > NEGLIGIBLE_CONTRIBUTION
        )
        return factors.selectExpr(*df.columns, *FACTOR_COLUMNS)

    def explain_customer(
        self, customers: DataFrame, customer_id: str, count: int = 5
    ) -> DataFrame:
        """Return one customer's top positive and negative factors, ranked together by magnitude."""
        matches = materialize(customers.filter(col("customer_id") == customer_id))
        if (match_count := matches.count()) != 1:
            raise DataCheckError(
                f"{match_count} customers have the id {customer_id}, not one"
            )
        return self._worked_example(matches, count)

    def explain_riskiest(self, customers: DataFrame, count: int = 6) -> DataFrame:
        """Like ``explain_customer``, but for the highest-scoring customer, if any."""
        by_risk = self.model.score(customers).orderBy(desc("log_odds"), "customer_id")
        return self._worked_example(by_risk.limit(1), count)

    def _worked_example(self, customer: DataFrame, count: int) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy(
            F.abs("contribution").desc(), "feature"
        )
        return self.factors_each_way(customer, count).select(
            "customer_id",
            "feature",
            "effect",
            row_number().over(window).alias("factor_rank"),
            "contribution",
            "odds_multiplier",
            "predicted_probability",
            "background_probability",
        )

    def contact_reasons(
        self, features: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
    ) -> DataFrame:
        """Aggregate customers by intervention and by the factor that raises their risk most.

        Scoring, assignment and explanation run in one scan, followed by one small aggregation.
        """
        inputs = struct(*PREDICTORS).alias("inputs")
        campaign = assign_interventions(
            self.model.score(features).select("*", inputs), threshold, keep=["inputs"]
        )
        contributions = self.contributions(
            campaign.select("primary_intervention", "inputs.*")
        )
        raises_risk = f"contribution > {literal(NEGLIGIBLE_CONTRIBUTION)}"
        leading_factor = named_columns(
            leading_factor=f"if({raises_risk}, feature, 'none')"
        )
        intervention_total = F.sum("customers").over(
            Window.partitionBy("primary_intervention")
        )
        return (
            _top_factors(contributions, "{}", 1)
            .groupBy("primary_intervention", *leading_factor)
            .agg(
                *named_columns(
                    customers="count(*)",
                    expected_churners="sum(predicted_probability)",
                    mean_contribution=f"avg(contribution) FILTER (WHERE {raises_risk})",
                )
            )
            .select(
                "primary_intervention",
                "leading_factor",
                "customers",
                (col("customers") / intervention_total).alias("share_of_intervention"),
                "expected_churners",
                "mean_contribution",
            )
        )
