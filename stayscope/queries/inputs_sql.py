"""DuckDB subqueries shared by the other ``*_sql`` modules."""

from collections.abc import Iterable

from stayscope.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def clean_records_sql(relation: str) -> str:
    """Build a subquery that selects the 52 cleaned columns from a snapshot relation."""
    return f"""(
    SELECT * REPLACE (
            coalesce(offer, 'No Offer') AS offer,
            coalesce(internet_type, 'No Internet') AS internet_type,
            coalesce(churn_category, 'Not Applicable') AS churn_category,
            coalesce(churn_reason, 'Not Applicable') AS churn_reason,
            repeat('0', 5 - length(zip_code::VARCHAR)) || zip_code AS zip_code),
        coalesce(churn_label = 'Yes', false)::INT AS churn_flag,
        coalesce(churn_label = 'No', false)::INT AS active_flag
    FROM {relation})"""


FEATURES = f"""(
    SELECT *,
        CASE WHEN tenure_in_months > 48 THEN '49–72 months'
             WHEN tenure_in_months > 24 THEN '25–48 months'
             WHEN tenure_in_months > 12 THEN '13–24 months'
             WHEN tenure_in_months > 6 THEN '7–12 months'
             WHEN tenure_in_months >= 0 THEN '1–6 months' END AS tenure_group,
        CASE WHEN age > 69 THEN '70+' WHEN age > 59 THEN '60–69' WHEN age > 44 THEN '45–59'
             WHEN age > 29 THEN '30–44' WHEN age <= 29 THEN '19–29' END AS age_group,
        CASE WHEN monthly_charge >= 90 THEN '$90+' WHEN monthly_charge >= 70 THEN '$70–$89.99'
             WHEN monthly_charge >= 35 THEN '$35–$69.99'
             WHEN monthly_charge < 35 THEN 'Under $35' END AS monthly_charge_band,
        CASE WHEN cltv >= 5380.5 THEN 'Premium Value' WHEN cltv >= 4527 THEN 'High Value'
             WHEN cltv >= 3469 THEN 'Core Value'
             WHEN cltv < 3469 THEN 'Emerging Value' END AS customer_value_segment,
        len([s FOR s IN [phone_service, internet_service, online_security, online_backup,
            device_protection_plan, premium_tech_support, streaming_tv, streaming_movies,
            streaming_music, unlimited_data] IF s = 'Yes'])::INT AS service_count,
        len([s FOR s IN [online_security, online_backup, device_protection_plan,
            premium_tech_support] IF s = 'Yes'])::INT AS protection_support_service_count,
        CASE WHEN number_of_referrals > 5 THEN '6+ Referrals'
             WHEN number_of_referrals > 2 THEN '3–5 Referrals'
             WHEN number_of_referrals > 0 THEN '1–2 Referrals'
             WHEN number_of_referrals = 0 THEN 'No Referrals' END AS referral_group,
        CASE contract WHEN 'Month-to-Month' THEN 'Higher' WHEN 'One Year' THEN 'Moderate'
             WHEN 'Two Year' THEN 'Lower' END || ' Contract Risk' AS contract_risk_group,
        len([sign FOR sign IN [contract = 'Month-to-Month', tenure_in_months <= 12,
            internet_type = 'Fiber Optic', premium_tech_support = 'No', monthly_charge >= 90]
            IF sign])::INT AS descriptive_risk_points,
        ['Lower', 'Lower', 'Elevated', 'High', 'Very High', 'Very High']
            [descriptive_risk_points + 1] AS descriptive_risk_segment,
        round_even(total_revenue / nullif(tenure_in_months, 0) * 100, 0) / 100
            AS avg_revenue_per_tenure_month,
        CASE WHEN number_of_referrals > 0 THEN 'Advocate'
             WHEN protection_support_service_count >= 2 THEN 'Protection Engaged'
             WHEN service_count >= 5 THEN 'Multi-Service'
             ELSE 'Basic Relationship' END AS customer_engagement_profile
    FROM {clean_records_sql("subscribers")})"""

SEGMENT_RULES = {
    "month_to_month_no_support": "contract = 'Month-to-Month' AND premium_tech_support = 'No'",
    "fiber_month_to_month": "contract = 'Month-to-Month' AND internet_type = 'Fiber Optic'",
    "high_value_high_risk": "cltv >= 4527 AND descriptive_risk_points >= 3",
    "early_tenure_month_to_month": "contract = 'Month-to-Month' AND tenure_in_months <= 6",
    "early_fiber_month_to_month": (
        "contract = 'Month-to-Month' AND internet_type = 'Fiber Optic' AND tenure_in_months <= 12"
    ),
    "senior_high_charge": "senior_citizen = 'Yes' AND monthly_charge >= 90",
    "focus_city": "city = 'Port Velmora'",
}

LATEST_SCORES = """(
    SELECT customer_id, predicted_churn_probability AS p
    FROM risk_scores WHERE p BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, p DESC) = 1)"""

SCORED = f"(SELECT * FROM {FEATURES} JOIN {LATEST_SCORES} USING (customer_id))"

_TEST_IDS = "(SELECT customer_id FROM split_members WHERE split = 'test')"
HOLDOUT = f"(SELECT * FROM subscribers SEMI JOIN {_TEST_IDS} USING (customer_id))"
TRAINING = f"(SELECT * FROM {FEATURES} ANTI JOIN {_TEST_IDS} USING (customer_id))"


def predictor_values_sql(relation: str, key: str) -> str:
    """Build a subquery that unpivots predictors to ``id, feature`` and ``number`` or ``label``."""
    entries = [f"('{c}', {c}::DOUBLE, NULL)" for c in NUMERIC_PREDICTORS]
    entries += [f"('{c}', NULL, {c})" for c in CATEGORICAL_PREDICTORS]
    return f"""(
    SELECT {key} AS id, v.*
    FROM {relation}, LATERAL (VALUES {", ".join(entries)}) v(feature, number, label))"""


TERM_VALUE = "((coalesce(if(kind = 'numeric', number, (label = level)::DOUBLE), if_null) - center) / scale)"
INTERCEPT = "(SELECT coefficient FROM model_terms WHERE kind = 'intercept')"


def term_values_sql(relation: str, key: str) -> str:
    """Build a subquery with one encoded ``value`` per record and saved model term."""
    return f"""(
    SELECT id, term, feature, coefficient, {TERM_VALUE} AS value
    FROM {predictor_values_sql(relation, key)} JOIN model_terms USING (feature))"""


def model_scores_sql(relation: str, key: str) -> str:
    """Build a subquery with the saved model's ``log_odds`` and probability ``p`` per record."""
    return f"""(
    SELECT *, 1 / (1 + exp(-log_odds)) AS p FROM (
        SELECT id, {INTERCEPT} + sum(coefficient * value ORDER BY term) AS log_odds
        FROM {term_values_sql(relation, key)} GROUP BY id))"""


_DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM score_requests)"
SCORED_REQUESTS = f"""(
    SELECT * FROM {_DISTINCT_REQUESTS} JOIN {model_scores_sql(_DISTINCT_REQUESTS, "request_id")} ON id = request_id)"""
