"""DuckDB SQL for scoring and explaining predictions by joining records to the saved model terms."""

from stayscope.queries.campaigns_sql import build_campaign_sql
from stayscope.queries.inputs_sql import (
    FEATURES,
    HOLDOUT,
    INTERCEPT,
    TERM_VALUE,
    model_scores_sql,
    predictor_values_sql,
    term_values_sql,
)
from stayscope.schema import PREDICTORS

_BACKGROUND_MEANS = f"""(
    SELECT term, favg(value) AS background_mean
    FROM {term_values_sql("subscribers", "customer_id")} GROUP BY term)"""


def _explanation_ctes(relation: str = "subscribers", key: str = "customer_id") -> str:
    """Build the shared CTEs, including ``factors`` with one row per record and predictor."""
    return f"""
WITH background AS MATERIALIZED {_BACKGROUND_MEANS},
scores AS MATERIALIZED {model_scores_sql(relation, key)},
contributions AS (
    SELECT id, feature, sum(coefficient * (value - background_mean)) AS contribution
    FROM {term_values_sql(relation, key)} JOIN background USING (term) GROUP BY id, feature),
factors AS (
    SELECT *, id AS {key}, p AS predicted_probability,
        if(contribution > 0, 'raises', 'lowers') AS effect, exp(contribution) AS odds_multiplier,
        row_number() OVER (PARTITION BY id, effect ORDER BY abs(contribution) DESC, feature)::INT
            AS rank_each_way,
        (SELECT 1 / (1 + exp(-{INTERCEPT} - sum(coefficient * background_mean)))
         FROM model_terms JOIN background USING (term)) AS background_probability
    FROM contributions JOIN scores USING (id)),
active_factors AS (
    SELECT * FROM factors
    WHERE abs(contribution) > 1e-12
        AND id::VARCHAR IN (SELECT customer_id FROM subscribers WHERE churn_label = 'No'))
"""


_CONTRIBUTION_RANK = (
    "row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, feature)::INT"
)

SAVED_MODEL_SCORES = f"""
SELECT id AS customer_id, log_odds, p AS predicted_probability, p >= 0.32 AS high_risk
FROM {model_scores_sql("subscribers", "customer_id")}
"""

EXPLANATION_BACKGROUND = f"""
SELECT term, feature, coefficient, exp(coefficient) AS odds_multiplier,
    if(coefficient > 0, 'raises', 'lowers') AS direction,
    row_number() OVER (ORDER BY abs(coefficient) DESC, term)::INT AS strength_rank, background_mean
FROM model_terms LEFT JOIN {_BACKGROUND_MEANS} USING (term) WHERE kind <> 'intercept'
"""

LOCAL_CONTRIBUTIONS = f"""{_explanation_ctes()}
SELECT customer_id, predicted_probability, background_probability,
    {", ".join(f"sum(contribution) FILTER (feature = '{p}') AS c_{p}" for p in PREDICTORS)}
FROM factors GROUP BY ALL
"""

ACTIVE_CUSTOMER_FACTORS = f"""{_explanation_ctes()}
SELECT customer_id, effect, rank_each_way AS factor_rank, feature, contribution, odds_multiplier,
    predicted_probability
FROM active_factors WHERE rank_each_way <= 3
"""

EXPLAIN_SUBMITTED_RECORDS = f"""
{_explanation_ctes("(SELECT DISTINCT * FROM score_requests)", "request_id")}
SELECT request_id, {_CONTRIBUTION_RANK} AS factor_rank, feature, contribution, effect, predicted_probability
FROM factors QUALIFY factor_rank <= 8
"""

EXPLANATION_EXPORT = f"""{_explanation_ctes()}
SELECT customer_id, feature, effect, {_CONTRIBUTION_RANK} AS factor_rank, contribution, odds_multiplier,
    predicted_probability, background_probability
FROM active_factors
WHERE rank_each_way <= 6 AND id = (
    SELECT id FROM scores JOIN subscribers ON id = subscribers.customer_id
    WHERE churn_label = 'No' ORDER BY log_odds DESC, id LIMIT 1)
"""

CAMPAIGN_CONTACT_REASONS = f"""{_explanation_ctes()}
SELECT primary_intervention, coalesce(feature, 'none') AS leading_factor, count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY primary_intervention) AS share_of_intervention,
    sum(p) AS expected_churners, avg(contribution) AS mean_contribution
FROM {build_campaign_sql(f"(SELECT * FROM {FEATURES} JOIN scores ON id = customer_id)")}
    LEFT JOIN (
        SELECT id, feature, contribution FROM active_factors
        WHERE effect = 'raises' AND rank_each_way = 1) USING (id)
GROUP BY primary_intervention, feature
"""

MARGINAL_PROFILES = f"""
WITH inputs AS MATERIALIZED {predictor_values_sql(HOLDOUT, "customer_id")},
scores AS MATERIALIZED {model_scores_sql(HOLDOUT, "customer_id")},
ranges AS (
    SELECT feature, quantile_cont(number, 0.05) AS low, quantile_cont(number, 0.95) AS high
    FROM inputs
    WHERE feature IN ('tenure_in_months', 'monthly_charge', 'number_of_referrals')
        AND number NOT NULL
    GROUP BY feature),
grid AS (
    SELECT feature, NULL AS label,
        floor(100 * (low + (high - low) * unnest(range(15)) / 14 + 1e-9) + 0.5) / 100 AS number
    FROM ranges
    UNION
    SELECT feature, coalesce(label, 'No Internet'), NULL FROM inputs
    WHERE feature = 'internet_type' OR label NOT NULL
        AND feature IN ('contract', 'premium_tech_support', 'online_security', 'payment_method')),
settings AS (
    SELECT feature, coalesce(label, printf('%.2f', number)) AS grid_value,
        sum(coefficient * {TERM_VALUE}) AS imposed
    FROM grid JOIN model_terms USING (feature) GROUP BY ALL),
own AS (
    SELECT id, feature, sum(coefficient * {TERM_VALUE}) AS share
    FROM inputs JOIN model_terms USING (feature) GROUP BY ALL)
SELECT feature, grid_value, favg(1 / (1 + exp(share - imposed - log_odds))) AS mean_probability,
    mean_probability - favg(p) AS change_from_background
FROM settings JOIN own USING (feature) JOIN scores USING (id) GROUP BY feature, grid_value
"""
