"""The portfolio queries in DuckDB SQL."""

from stayscope.operators.filters import COMPARISON_DIMENSIONS, FILTER_FIELDS
from stayscope.operators.profiles import PROFILE_DIMENSIONS
from stayscope.queries.inputs_sql import FEATURES, LATEST_SCORES, union
from stayscope.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

_WITH_FEATURES = f"WITH features AS MATERIALIZED {FEATURES}"

BUILD_FEATURE_TABLE = f"SELECT * FROM {FEATURES}"

CUSTOMER_BANDS = f"""
SELECT customer_id, tenure_group, age_group, monthly_charge_band, customer_value_segment,
    referral_group, contract_risk_group
FROM {FEATURES}
"""

CUSTOMER_RISK_PROFILE = f"""
SELECT customer_id, service_count, protection_support_service_count, descriptive_risk_points,
    descriptive_risk_segment, avg_revenue_per_tenure_month, customer_engagement_profile
FROM {FEATURES}
"""

PORTFOLIO_KPIS = f"""
SELECT count(*) AS total_customers,
    count(*) FILTER (churn_flag = 1) AS churned_customers,
    total_customers - churned_customers AS not_churned_customers,
    count(*) FILTER (customer_status = 'Stayed') AS stayed_customers,
    count(*) FILTER (customer_status = 'Joined') AS joined_customers,
    avg(churn_flag) AS churn_rate, avg(1 - churn_flag) AS non_churn_rate,
    stayed_customers / nullif(stayed_customers + churned_customers, 0)
        AS established_retention_rate,
    avg(monthly_charge) AS avg_monthly_charge, avg(tenure_in_months) AS avg_tenure,
    avg(cltv) AS avg_cltv,
    coalesce(sum(churn_flag * total_revenue), 0) AS churned_revenue,
    coalesce(sum(churn_flag * monthly_charge), 0) AS churned_monthly_charge,
    coalesce(sum(churn_flag * cltv), 0)::BIGINT AS churned_cltv
FROM {FEATURES}
"""

CHURN_BY_DIMENSION = _WITH_FEATURES + union(
    f"""SELECT '{dimension}' AS dimension, {dimension}::VARCHAR AS segment, count(*) AS customers,
        sum(churn_flag)::BIGINT AS churned_customers, avg(churn_flag) AS churn_rate
    FROM features GROUP BY {dimension}"""
    for dimension in PROFILE_DIMENSIONS
)

CHURN_BY_TENURE = f"""
SELECT tenure_group, count(*) AS customers, sum(churn_flag)::BIGINT AS churned_customers,
    churned_customers / customers AS churn_rate,
    printf('%.1f%%', round_even(1000 * churn_rate, 0) / 10) AS churn_rate_label
FROM {FEATURES} GROUP BY tenure_group
"""

CHURN_REASON_SHARES = _WITH_FEATURES + union(
    f"""SELECT '{kind}' AS kind, churn_{kind} AS label, count(*) AS customers,
        customers / sum(customers) OVER () AS share_of_churn,
        row_number() OVER (ORDER BY customers DESC, label) AS label_rank
    FROM features WHERE churn_flag = 1 GROUP BY label"""
    for kind in ("category", "reason")
)

COMMERCIAL_SUMMARY = f"""
SELECT churn_flag, count(*) AS customers, avg(monthly_charge) AS avg_monthly_charge,
    avg(tenure_in_months) AS avg_tenure, avg(total_revenue) AS avg_total_revenue,
    avg(cltv) AS avg_cltv, avg(avg_revenue_per_tenure_month) AS avg_revenue_per_month
FROM {FEATURES} GROUP BY churn_flag
"""

CHARGE_DISTRIBUTION = f"""
SELECT churn_flag, count(*) AS customers, min(monthly_charge) AS minimum,
    quantile_cont(monthly_charge, 0.25) AS q1, quantile_cont(monthly_charge, 0.5) AS median,
    quantile_cont(monthly_charge, 0.75) AS q3, max(monthly_charge) AS maximum
FROM {FEATURES} WHERE monthly_charge NOT NULL GROUP BY churn_flag
"""

PREDICTOR_DEFAULTS = _WITH_FEATURES + union(
    [
        f"""SELECT '{column}' AS feature, median({column}::DOUBLE) AS default_number,
            NULL::VARCHAR AS default_label FROM features"""
        for column in NUMERIC_PREDICTORS
    ]
    + [
        f"""SELECT '{column}', NULL, (SELECT {column} FROM features WHERE {column} NOT NULL
            GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""
        for column in CATEGORICAL_PREDICTORS
    ]
)

_FILTER_FIELD_VALUE = f"CASE field {' '.join(f'WHEN {field!r} THEN {field}' for field in FILTER_FIELDS)} END"
_WITH_MATCHES = f"""{_WITH_FEATURES},
filters AS (
    SELECT filter_id, bool_and(field IN {FILTER_FIELDS}) AS is_valid, count(*) AS conditions
    FROM saved_filters GROUP BY filter_id),
met AS (
    SELECT filter_id, customer_id, count(*) AS conditions
    FROM features JOIN saved_filters
        ON coalesce(len(choices), 0) = 0 OR list_contains(choices, {_FILTER_FIELD_VALUE})
    GROUP BY filter_id, customer_id),
matches AS MATERIALIZED (
    SELECT filter_id, features.*
    FROM met JOIN filters USING (filter_id, conditions) JOIN features USING (customer_id)
    WHERE is_valid)
"""

SAVED_FILTER_KPIS = f"""{_WITH_MATCHES}
SELECT filter_id, is_valid, if(is_valid, count(customer_id), NULL) AS customers,
    avg(churn_flag) AS churn_rate, avg(tenure_in_months) AS avg_tenure,
    avg(monthly_charge) AS avg_monthly_charge
FROM filters LEFT JOIN matches USING (filter_id) GROUP BY filter_id, is_valid
"""

FILTERED_CHURN_COMPARISON = _WITH_MATCHES + union(
    f"""SELECT filter_id, '{dimension}' AS dimension, {dimension} AS segment, count(*) AS customers,
        sum(churn_flag) / customers AS churn_rate,
        row_number() OVER (PARTITION BY filter_id ORDER BY churn_rate DESC, segment)::INT
            AS rate_rank
    FROM matches WHERE segment NOT NULL GROUP BY filter_id, segment"""
    for dimension in COMPARISON_DIMENSIONS
)

DASHBOARD_REFRESH = f"""
SELECT count(*) AS total_customers, count(*) FILTER (churn_flag = 1) AS churned_customers,
    count(*) FILTER (active_flag = 1) AS active_customers, avg(churn_flag) AS churn_rate,
    count(*) FILTER (high) AS high_risk_customers,
    high_risk_customers / nullif(active_customers, 0) AS high_risk_share,
    coalesce(sum(monthly_charge) FILTER (high), 0) AS monthly_charge_exposure,
    coalesce(sum(p * monthly_charge) FILTER (high), 0) AS risk_weighted_exposure,
    coalesce(sum(cltv) FILTER (high), 0)::BIGINT AS high_risk_cltv
FROM (
    SELECT *, active_flag = 1 AND p >= 0.32 AS high
    FROM {FEATURES} LEFT JOIN {LATEST_SCORES} USING (customer_id))
"""

ADHOC_CUSTOMER_SELECTION = f"""
SELECT customer_id, churn_flag, tenure_in_months, monthly_charge, count(*) OVER () AS customers,
    avg(churn_flag) OVER () AS churn_rate, avg(tenure_in_months) OVER () AS avg_tenure,
    avg(monthly_charge) OVER () AS avg_monthly_charge
FROM {FEATURES}
WHERE contract = 'Month-to-Month' AND internet_type = 'Fiber Optic' AND premium_tech_support = 'No'
"""

CHURN_CUBE = f"""
SELECT grouping(contract, internet_type, tenure_group)::INT AS subtotal_level,
    contract, internet_type, tenure_group, count(*) AS customers,
    sum(churn_flag)::BIGINT AS churned_customers, sum(active_flag)::BIGINT AS active_customers,
    avg(churn_flag) AS churn_rate,
    coalesce(sum(monthly_charge) FILTER (active_flag = 1), 0) AS active_monthly_charge
FROM {FEATURES} GROUP BY CUBE (contract, internet_type, tenure_group) HAVING count(*) > 0
"""
