"""The statistical queries expressible in DuckDB SQL, which lacks p-values and bootstrapping."""

from itertools import combinations

from stayscope.operators.associations import CATEGORICAL_FIELDS
from stayscope.queries.inputs_sql import union
from stayscope.schema import MEASURES

_Z_95 = "1.959963984540054::DOUBLE"
_IS_CHURNED = "churn_label = 'Yes'"
_COMPARISON_CONDITIONS = {
    "contract": ("= 'Month-to-Month'", "= 'Two Year'"),
    "tenure_in_months": ("BETWEEN 1 AND 6", "BETWEEN 49 AND 72"),
    "internet_type": ("= 'Fiber Optic'", "= 'DSL'"),
    "premium_tech_support": ("= 'No'", "= 'Yes'"),
    "online_security": ("= 'No'", "= 'Yes'"),
    "senior_citizen": ("= 'Yes'", "= 'No'"),
    "dependents": ("= 'No'", "= 'Yes'"),
    "payment_method": ("= 'Bank Withdrawal'", "= 'Credit Card'"),
    "city": ("= 'Port Velmora'", "IS DISTINCT FROM 'Port Velmora'"),
}

CONTINGENCY_CELLS = union(
    f"""SELECT '{field}' AS feature, {field} AS level, count(*) AS customers,
        count(*) FILTER ({_IS_CHURNED}) AS churned_customers,
        customers * sum(churned_customers) OVER () / sum(customers) OVER () AS expected_churned,
        customers - expected_churned AS expected_not_churned
    FROM subscribers GROUP BY level""" for field in CATEGORICAL_FIELDS
)

_AVERAGE_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {m}) + (count(*) OVER (PARTITION BY {m}) - 1) / 2 AS {m}"
    for m in MEASURES
)
_CORRELATIONS = union(
    f"""SELECT '{feature_1}' AS feature_1, '{feature_2}' AS feature_2,
        corr({feature_1}, {feature_2}) AS spearman_correlation, count(*) AS customers FROM ranks"""
    for feature_1, feature_2 in combinations(MEASURES, 2)
)

SPEARMAN_REDUNDANCY = f"""
WITH ranks AS MATERIALIZED (
    SELECT {_AVERAGE_RANKS} FROM subscribers WHERE ({" + ".join(MEASURES)}) NOT NULL)
SELECT * FROM ({_CORRELATIONS})
WHERE isfinite(spearman_correlation) AND abs(spearman_correlation) >= 0.7
"""


def _wilson_bound_sql(rate: str, n: str, sign: str) -> str:
    margin = (
        f"{_Z_95} * sqrt({rate} * (1 - {rate}) / {n} + {_Z_95} ^ 2 / (4 * {n} ^ 2))"
    )
    return f"(({rate} + {_Z_95} ^ 2 / (2 * {n}) {sign} {margin}) / (1 + {_Z_95} ^ 2 / {n}))"


_COMPARISON_GROUPS = [("overall", "all", "true")] + [
    (column, side, f"{column} {condition}")
    for column, conditions in _COMPARISON_CONDITIONS.items()
    for side, condition in zip(("exposed", "reference"), conditions)
]

CHURN_RATE_INTERVALS = union(
    f"""SELECT '{comparison_id}' AS comparison_id, '{side}' AS side, count(*) AS customers,
        count(*) FILTER ({_IS_CHURNED}) AS churned_customers,
        churned_customers / nullif(customers, 0) AS churn_rate,
        {_wilson_bound_sql("churn_rate", "customers", "-")} AS ci_lower,
        {_wilson_bound_sql("churn_rate", "customers", "+")} AS ci_upper
    FROM subscribers WHERE {predicate}"""
    for comparison_id, side, predicate in _COMPARISON_GROUPS
)


def _effect_sizes_sql(counts_sql: str, *leading_columns: str) -> str:
    """Build effect size SQL from a query of churned and total counts ``k1, n1`` and ``k2, n2``."""
    return f"""
SELECT {", ".join(leading_columns)}, p1 - p2 AS risk_difference,
    risk_difference - sqrt((p1 - {_wilson_bound_sql("p1", "n1", "-")}) ^ 2
        + ({_wilson_bound_sql("p2", "n2", "+")} - p2) ^ 2) AS difference_lower,
    risk_difference + sqrt(({_wilson_bound_sql("p1", "n1", "+")} - p1) ^ 2
        + (p2 - {_wilson_bound_sql("p2", "n2", "-")}) ^ 2) AS difference_upper,
    p1 / nullif(p2, 0) AS risk_ratio,
    adjusted / factor AS ratio_lower, adjusted * factor AS ratio_upper,
    coalesce(difference_lower > 0 AND ratio_lower > 1, false) AS validated_difference
FROM (
    SELECT *, k1 / nullif(n1, 0) AS p1, k2 / nullif(n2, 0) AS p2,
        if(n1 * n2 = 0, NULL, (k1 + 0.5) / (n1 + 0.5) / ((k2 + 0.5) / (n2 + 0.5))) AS adjusted,
        exp({_Z_95} * sqrt(1 / (k1 + 0.5) - 1 / (n1 + 0.5) + 1 / (k2 + 0.5) - 1 / (n2 + 0.5)))
            AS factor
    FROM ({counts_sql}))
"""


RISK_COMPARISONS = _effect_sizes_sql(
    union(
        f"""SELECT '{column}' AS comparison_id,
            count(*) FILTER ({column} {exposed}) AS n1, count(*) FILTER ({column} {reference}) AS n2,
            count(*) FILTER ({_IS_CHURNED} AND {column} {exposed}) AS k1,
            count(*) FILTER ({_IS_CHURNED} AND {column} {reference}) AS k2
        FROM subscribers"""
        for column, (exposed, reference) in _COMPARISON_CONDITIONS.items()
    ),
    "comparison_id",
)

CITY_RISK_COMPARISONS = _effect_sizes_sql(
    f"""SELECT city, count(*) AS n1, count(*) FILTER ({_IS_CHURNED}) AS k1,
        (sum(n1) OVER ())::BIGINT - n1 AS n2, (sum(k1) OVER ())::BIGINT - k1 AS k2
    FROM subscribers GROUP BY city QUALIFY city NOT NULL AND n1 >= 50""",
    "city",
    "n1 AS customers",
    "p1 AS churn_rate",
    "p2 AS rest_churn_rate",
)
