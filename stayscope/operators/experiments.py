"""Treatment effect estimation for stratified randomised experiments.

Units are rows with a boolean ``treated``, a numeric ``outcome`` and a numeric pre-treatment
``covariate``. Outcomes are regression-adjusted for the covariate, which corrects for chance
imbalance between the arms and narrows the confidence interval (CUPED; Deng, Xu, Kohavi and Walker,
2013). All statistics are computed from sums over units, so a stratum may be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stayscope.functions.intervals import CONFIDENCE, critical_value
from stayscope.functions.sql import literal, named_columns
from stayscope.functions.tails import chi_square_p_value
from stayscope.operators.joins import join_lookup
from stayscope.storage import materialize

# With fewer units in an arm, the standard error is too noisy for inverse-variance weighting.
MIN_ARM_UNITS = 30
# Smaller standard errors are floating-point noise, left when the covariate fully explains the outcome.
NEGLIGIBLE_ERROR = 1e-12
# Aggregate for the regression slope of outcome on covariate; null if the covariate is constant.
COVARIATE_SLOPE_SQL = (
    "if(min(covariate) < max(covariate), regr_slope(outcome, covariate), NULL)"
)


def _arm_difference_sql(column: str) -> str:
    return f"avg({column}) FILTER (WHERE treated) - avg({column}) FILTER (WHERE NOT treated)"


def estimate_stratum_effects(units: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Estimate the treatment effect in each stratum that has both arms.

    ``effect`` and ``covariate_gap`` are the treated mean minus the control mean. The regression
    slope and residual variance are computed over both arms together, and give the
    ``adjusted_effect`` and its ``standard_error``.

    ``units`` is read twice and must not have null stratum keys.
    """
    slopes = units.groupBy(*strata).agg(
        *named_columns(size="count(*)", slope=COVARIATE_SLOPE_SQL)
    )
    adjusted = join_lookup(units, materialize(slopes), strata, "size").selectExpr(
        "*", "outcome - coalesce(slope, 0) * covariate AS residual"
    )
    effects = adjusted.groupBy(*strata).agg(
        *named_columns(
            units="count(*)",
            outcomes="sum(outcome)",
            control_units="count_if(NOT treated)",
            control_outcomes="sum(outcome) FILTER (WHERE NOT treated)",
            effect=_arm_difference_sql("outcome"),
            covariate_gap=_arm_difference_sql("covariate"),
            adjusted_effect=_arm_difference_sql("residual"),
            standard_error=(
                "sqrt(var_samp(residual) * (try_divide(1, count_if(treated))"
                " + try_divide(1, count_if(NOT treated))))"
            ),
        )
    )
    return effects.filter("control_units BETWEEN 1 AND units - 1")


def pool_effects(effects: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Pool ``estimate_stratum_effects`` output per group, weighting strata by their share of units.

    Arms are only compared within a stratum, so allocation ratios may differ between strata.
    """
    count_cols = ("units", "outcomes", "control_units", "control_outcomes")
    mean_cols = ("effect", "covariate_gap", "adjusted_effect")
    return effects.groupBy(*group_by).agg(
        *named_columns(
            **{column: f"sum({column})" for column in count_cols},
            **{column: f"sum(units * {column}) / sum(units)" for column in mean_cols},
            standard_error="sqrt(sum(pow(units * standard_error, 2))) / sum(units)",
        )
    )


def add_confidence_interval(
    effects: DataFrame, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add the adjusted effect's normal confidence interval as ``ci_lower`` and ``ci_upper``."""
    margin = f"{literal(critical_value(confidence))} * standard_error"
    return effects.select(
        "*",
        *named_columns(
            ci_lower=f"adjusted_effect - {margin}",
            ci_upper=f"adjusted_effect + {margin}",
        ),
    )


def add_p_value(effects: DataFrame) -> DataFrame:
    """Add the adjusted effect's two-sided ``p_value``, which is 1 if the standard error is negligible."""
    z = f"if(standard_error > {literal(NEGLIGIBLE_ERROR)}, adjusted_effect / standard_error, 0D)"
    return effects.withColumn(
        "p_value", chi_square_p_value(expr(f"pow({z}, 2)"), lit(1))
    )


def add_heterogeneity_test(
    effects: DataFrame, family_keys: Sequence[str], min_arm_units: int = MIN_ARM_UNITS
) -> DataFrame:
    """Run Cochran's Q test for equal effects across the disjoint subgroups of each family.

    A row is ``comparable`` if its standard error is not negligible and each arm has at least
    ``min_arm_units`` units. Every row gets the ``heterogeneity_p_value`` of its family's comparable
    rows, or null if there are fewer than two. ``effects`` is read twice.
    """
    weighted = effects.select(
        "*",
        *named_columns(
            comparable=f"standard_error > {literal(NEGLIGIBLE_ERROR)}"
            f" AND least(control_units, units - control_units) >= {min_arm_units}",
            _weight="if(comparable, pow(standard_error, -2), NULL)",
        ),
    )
    weighted_sum_sq, weighted_sum = (
        f"sum(_weight * pow(adjusted_effect, {power}))" for power in (2, 1)
    )
    tests = weighted.groupBy(*family_keys).agg(
        *named_columns(
            _groups="count(*)",
            degrees="count(_weight) - 1",
            q=f"if(count(_weight) > 1, {weighted_sum_sq} - pow({weighted_sum}, 2) / sum(_weight), NULL)",
        )
    )
    p_value = chi_square_p_value(col("q"), col("degrees")).alias(
        "heterogeneity_p_value"
    )
    tests = materialize(tests.select(*family_keys, "_groups", p_value))
    return join_lookup(weighted, tests, family_keys, "_groups").drop(
        "_weight", "_groups"
    )
