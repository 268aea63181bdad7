"""Churn rate comparisons between customer groups, with confidence intervals."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.functions.intervals import CONFIDENCE, rate_ratio_bounds, wilson_bounds
from stayscope.functions.sql import literal, named_columns, total
from stayscope.operators.geography import HOTSPOT_MIN_CUSTOMERS
from stayscope.operators.reshape import summarize_each, add_summary_columns
from stayscope.operators.segments import FOCUS_CITY


@dataclass(frozen=True)
class Comparison:
    """Two mutually exclusive SQL predicates; ``exposed`` is hypothesized to have higher churn."""

    exposed: str
    reference: str


def _make_comparison(column: str, exposed: str, reference: str) -> Comparison:
    return Comparison(
        f"{column} = {literal(exposed)}", f"{column} = {literal(reference)}"
    )


COMPARISONS = {
    "contract": _make_comparison("contract", "Month-to-Month", "Two Year"),
    "tenure_in_months": Comparison(
        "tenure_in_months BETWEEN 1 AND 6", "tenure_in_months BETWEEN 49 AND 72"
    ),
    "internet_type": _make_comparison("internet_type", "Fiber Optic", "DSL"),
    "premium_tech_support": _make_comparison("premium_tech_support", "No", "Yes"),
    "online_security": _make_comparison("online_security", "No", "Yes"),
    "senior_citizen": _make_comparison("senior_citizen", "Yes", "No"),
    "dependents": _make_comparison("dependents", "No", "Yes"),
    "payment_method": _make_comparison(
        "payment_method", "Bank Withdrawal", "Credit Card"
    ),
    "city": Comparison(
        f"city = {literal(FOCUS_CITY)}", f"NOT city <=> {literal(FOCUS_CITY)}"
    ),
}

EFFECT_COLUMNS = (
    "risk_difference",
    "difference_lower",
    "difference_upper",
    "risk_ratio",
    "ratio_lower",
    "ratio_upper",
    "validated_difference",
)


def compute_rate_intervals(
    features: DataFrame,
    comparisons: Mapping[str, Comparison] = COMPARISONS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return churn rates with Wilson intervals, overall and for both groups of each comparison."""
    groups = [("overall", "all", "true")]
    for name, comparison in comparisons.items():
        groups += [
            (name, "exposed", comparison.exposed),
            (name, "reference", comparison.reference),
        ]
    counts = summarize_each(
        features,
        (
            {
                "comparison_id": literal(name),
                "side": literal(side),
                "customers": f"count_if({predicate})",
                "churned_customers": total("churn_flag", predicate),
            }
            for name, side, predicate in groups
        ),
    )
    lower, upper = wilson_bounds("churned_customers", "customers", confidence)
    rate = "try_divide(churned_customers, customers)"
    return counts.select(
        "*", *named_columns(churn_rate=rate, ci_lower=lower, ci_upper=upper)
    )


def add_effects(counts: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Add rates and ``EFFECT_COLUMNS`` to rows of ``{exposed,reference}_{customers,churned}``.

    The risk difference uses Newcombe's hybrid score interval. A difference is validated only if its
    lower bound is above 0 and the risk ratio's lower bound is above 1.
    """
    rate_exprs, count_columns = {}, []
    for side in ("exposed", "reference"):
        churned = f"{side}_churned"
        customers = f"{side}_customers"
        rate_exprs[f"{side}_rate"] = f"try_divide({churned}, {customers})"
        bounds = wilson_bounds(churned, customers, confidence)
        rate_exprs[f"{side}_lower"], rate_exprs[f"{side}_upper"] = bounds
        count_columns += [churned, customers]
    lower_margin = (
        "hypot(exposed_rate - exposed_lower, reference_upper - reference_rate)"
    )
    upper_margin = (
        "hypot(exposed_upper - exposed_rate, reference_rate - reference_lower)"
    )
    ratio_lower, ratio_upper = rate_ratio_bounds(*count_columns, confidence)
    return counts.select("*", *named_columns(**rate_exprs)).select(
        "*",
        *named_columns(
            risk_difference="exposed_rate - reference_rate",
            difference_lower=f"risk_difference - {lower_margin}",
            difference_upper=f"risk_difference + {upper_margin}",
            risk_ratio="try_divide(exposed_rate, reference_rate)",
            ratio_lower=ratio_lower,
            ratio_upper=ratio_upper,
            validated_difference="(difference_lower > 0 AND ratio_lower > 1) IS TRUE",
        ),
    )


def compare_groups(
    features: DataFrame,
    comparisons: Mapping[str, Comparison] = COMPARISONS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Evaluate all comparisons in one scan. Pass ``COMPARISONS | {...}`` to add your own.

    The intervals assume disjoint groups, so the job fails if a customer belongs to both.
    """

    def build_aggregates(name: str, groups: Comparison) -> dict[str, str]:
        overlap = f"count_if(({groups.exposed}) AND ({groups.reference}))"
        error_sql = (
            f"raise_error({literal(f'the groups of comparison {name} overlap')})"
        )
        return {
            "comparison_id": literal(name),
            "exposed_group": literal(groups.exposed),
            "reference_group": literal(groups.reference),
            "exposed_customers": f"if({overlap} > 0, {error_sql}, count_if({groups.exposed}))",
            "exposed_churned": total("churn_flag", groups.exposed),
            "reference_customers": f"count_if({groups.reference})",
            "reference_churned": total("churn_flag", groups.reference),
        }

    counts = summarize_each(
        features, (build_aggregates(*entry) for entry in comparisons.items())
    )
    return add_effects(counts, confidence)


def compare_cities(
    features: DataFrame,
    minimum_customers: int = HOTSPOT_MIN_CUSTOMERS["city"],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compare churn in each city with at least ``minimum_customers`` against all other customers.

    The reference counts are the overall totals minus the city's counts.
    """
    cities = (
        features.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            *named_columns(
                exposed_customers="count(*)", exposed_churned="sum(churn_flag)"
            )
        )
        .filter(f"exposed_customers >= {minimum_customers}")
    )
    totals = features.select(
        *named_columns(all_customers="count(*)", all_churned="sum(churn_flag)")
    )
    counts = add_summary_columns(cities, totals).selectExpr(
        *cities.columns,
        "all_customers - exposed_customers AS reference_customers",
        "all_churned - exposed_churned AS reference_churned",
    )
    return add_effects(counts, confidence).selectExpr(
        "city",
        "exposed_customers AS customers",
        "exposed_rate AS churn_rate",
        "reference_rate AS rest_churn_rate",
        *EFFECT_COLUMNS,
    )
