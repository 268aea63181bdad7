"""The data-quality queries in DuckDB SQL."""

from stayscope.operators.features import ENGINEERED_FEATURES
from stayscope.queries.inputs_sql import FEATURES, union
from stayscope.schema import BLANK_LABELS, MEASURES, SNAPSHOT_COLUMNS, YES_NO_COLUMNS


def _xor_sql(left: str, right: str) -> str:
    return f"coalesce({left}, false) <> coalesce({right}, false)"


_CONSISTENCY_RULES = {
    "under_30": _xor_sql("age < 30", "under_30 = 'Yes'"),
    "senior": _xor_sql("age >= 65", "senior_citizen = 'Yes'"),
    "dependents": _xor_sql("number_of_dependents > 0", "dependents = 'Yes'"),
    "referrals": _xor_sql("number_of_referrals > 0", "referred_a_friend = 'Yes'"),
    "status": _xor_sql("customer_status = 'Churned'", "churn_label = 'Yes'"),
    "phone_average": "phone_service = 'No' AND coalesce(avg_monthly_long_distance_charges, 1) <> 0",
    "phone_total": "phone_service = 'No' AND coalesce(total_long_distance_charges, 1) <> 0",
    "internet_download": "internet_service = 'No' AND coalesce(avg_monthly_gb_download, 1) <> 0",
    "internet_type_present": "internet_service = 'No' AND internet_type NOT NULL",
    "internet_type_missing": "internet_service = 'Yes' AND internet_type IS NULL",
    "churn_details_present": "churn_label = 'No' AND ifnull(churn_category, churn_reason) NOT NULL",
    "churn_details_missing": "churn_label = 'Yes' AND (churn_category || churn_reason) IS NULL",
}
_RANGE_RULES = {column: f"{column} < 0" for column in (*MEASURES, "population")} | {
    "latitude": "latitude IS NULL OR latitude NOT BETWEEN -90 AND 90",
    "longitude": "longitude IS NULL OR longitude NOT BETWEEN -180 AND 180",
}
_EXPECTED_REVENUE = "(total_charges + total_long_distance_charges + total_extra_data_charges - total_refunds)"
_REVENUE_GAP = f"abs(total_revenue - {_EXPECTED_REVENUE})"
_REVENUE_MISMATCH = (
    f"coalesce({_REVENUE_GAP} > 0.01 + 0.00001 * abs({_EXPECTED_REVENUE}), true)"
)

# Predicates that match invalid records, keyed by rule category and rule name.
VALIDATION_RULES = {
    "has_missing": {
        c: f"{c} IS NULL" for c in SNAPSHOT_COLUMNS if c not in BLANK_LABELS
    },
    "bad_domain": {c: f"{c} <> 'Yes' AND {c} <> 'No'" for c in YES_NO_COLUMNS},
    "bad_consistency": _CONSISTENCY_RULES,
    "bad_range": _RANGE_RULES,
    "bad_revenue": {"total_revenue": _REVENUE_MISMATCH},
}


def _unpivot_as_text_sql(relation: str) -> str:
    return f"""(SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {relation})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))"""


MISSING_VALUE_PROFILE = f"""
SELECT column_name, count(*) - count(value) AS missing_count,
    100 * missing_count / count(*) AS missing_percent,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM {_unpivot_as_text_sql("subscribers")} GROUP BY column_name HAVING missing_count > 0
"""

YES_NO_DOMAIN_CHECK = union(
    f"""SELECT '{column}' AS column_name, {column} AS bad_value, count(*) AS failed_rows
    FROM subscribers WHERE {predicate} GROUP BY {column}"""
    for column, predicate in VALIDATION_RULES["bad_domain"].items()
)

CONSISTENCY_RULE_COUNTS = union(
    f"SELECT '{rule_id}' AS rule_id, count(*) AS failed_rows FROM subscribers WHERE {predicate}"
    for rule_id, predicate in _CONSISTENCY_RULES.items()
)

RANGE_CHECK_COUNTS = union(
    f"""SELECT '{column}' AS column_name, count(*) FILTER ({predicate}) AS failed_rows,
        min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
    FROM subscribers""" for column, predicate in _RANGE_RULES.items()
)

REVENUE_RECONCILIATION = f"""
SELECT count(*) AS checked_rows, count(*) - count({_REVENUE_GAP}) AS incomplete_rows,
    count(*) FILTER ({_REVENUE_MISMATCH}) AS failed_rows, round(max({_REVENUE_GAP}), 6) AS max_gap
FROM subscribers
"""

FEATURE_CHECKS = f"""
SELECT customer_id, feature, if(value IS NULL, 'missing', 'out_of_range') AS problem
FROM (SELECT COLUMNS(*)::VARCHAR FROM {FEATURES})
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(ENGINEERED_FEATURES)}))
WHERE value IS NULL OR CASE feature
    WHEN 'service_count' THEN value::INT NOT BETWEEN 0 AND 10
    WHEN 'protection_support_service_count' THEN value::INT NOT BETWEEN 0 AND 4
    WHEN 'descriptive_risk_points' THEN value::INT NOT BETWEEN 0 AND 5
    WHEN 'avg_revenue_per_tenure_month' THEN value::DOUBLE <= 0 END
"""

FIELD_GOVERNANCE = f"""
SELECT feature,
    CASE WHEN feature IN ('churn_label', 'churn_flag') THEN 'target'
        WHEN feature IN ('customer_status', 'active_flag') THEN 'direct_leakage'
        WHEN feature IN ('churn_category', 'churn_reason') THEN 'post_outcome'
        WHEN feature = 'churn_score' THEN 'external_score'
        WHEN feature = 'satisfaction_score' THEN 'timing_unknown'
        WHEN feature IN ('cltv', 'customer_value_segment') THEN 'provenance_unknown'
        WHEN feature = 'customer_id' THEN 'identifier'
        WHEN feature IN ('country', 'state', 'quarter') THEN 'constant'
        WHEN feature IN ('city', 'zip_code', 'latitude', 'longitude', 'population') THEN 'geography'
        WHEN feature IN ('gender', 'age', 'under_30', 'senior_citizen') THEN 'fairness_review'
        WHEN feature LIKE '%service_count' THEN 'engineered_aggregate'
        WHEN feature IN {ENGINEERED_FEATURES} THEN 'engineered_reporting'
        ELSE 'eligible' END AS governance_status,
    count(*) OVER (PARTITION BY governance_status) AS fields_with_status,
    null_rows, distinct_values,
    (governance_status = 'constant') <> (distinct_values = 1) AS drifted
FROM (
    SELECT column_name AS feature, count(*) - count(value) AS null_rows,
        count(DISTINCT [value]) AS distinct_values
    FROM {_unpivot_as_text_sql(FEATURES)} GROUP BY column_name)
"""

SCORE_JOIN_AUDIT = """
WITH matches AS (
    SELECT count(scored_at) AS n
    FROM subscribers LEFT JOIN risk_scores USING (customer_id) GROUP BY customer_id)
SELECT count(*) AS customers, count(*) FILTER (n = 0) AS unscored_customers,
    count(*) FILTER (n = 1) AS once_scored_customers,
    count(*) FILTER (n > 1) AS repeat_scored_customers,
    (SELECT count(*) FROM risk_scores) AS score_rows,
    (SELECT count(*) - count(customer_id) FROM risk_scores) AS null_id_rows,
    (SELECT count(customer_id) FROM risk_scores ANTI JOIN subscribers USING (customer_id))
        AS orphan_rows,
    (SELECT count(*) FROM risk_scores
     WHERE coalesce(predicted_churn_probability, -1) NOT BETWEEN 0 AND 1)
        AS invalid_probability_rows,
    (SELECT count(customer_id) = count(DISTINCT customer_id) FROM risk_scores) AS one_to_one
FROM matches
"""

SPLIT_RECONCILIATION = """
SELECT customer_id,
    CASE WHEN sides IS NULL THEN 'missing'
        WHEN subscribers.customer_id IS NULL THEN 'unknown_customer'
        WHEN list_has_all(sides, ['train', 'test']) THEN 'overlap'
        WHEN NOT list_has_all(['train', 'test'], sides) THEN 'bad_label'
        WHEN len(sides) > 1 THEN 'repeated' END AS problem,
    coalesce(len(sides), 0) AS member_rows
FROM subscribers FULL JOIN (
    SELECT customer_id, list(coalesce(split, '')) AS sides
    FROM split_members WHERE customer_id NOT NULL GROUP BY customer_id) USING (customer_id)
WHERE problem NOT NULL
"""
