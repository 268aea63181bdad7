"""DuckDB SQL equivalents of the decision queries, using a recursive CTE for greedy selection."""

from stayscope.queries.campaigns_sql import CAMPAIGN


def _policy_sql(
    budget: str = "15000", capacity: str = "500", save_rate: float = 0.35
) -> str:
    return f"""
    SELECT {save_rate} AS policy_id, 'net_benefit' AS objective, {budget} AS budget,
        {capacity} AS capacity, 0.75 AS reach_rate, 0.5 AS acceptance_rate,
        {save_rate} AS incremental_save_rate, 12 AS retention_horizon_months,
        0.7 AS gross_margin_rate, 4 AS contact_cost_per_target, 1 AS offer_cost_multiplier"""


def _decision_ctes(policies_sql: str) -> str:
    """Build the shared CTEs, including ``decided``, which has one outcome per customer and policy."""
    return f"""
WITH RECURSIVE campaign AS MATERIALIZED {CAMPAIGN},
policies AS MATERIALIZED ({policies_sql}),
valued AS (
    SELECT *, reach_rate::DOUBLE * acceptance_rate AS taken,
        p * taken * incremental_save_rate AS expected_saves,
        expected_saves * charge * retention_horizon_months * gross_margin_rate AS expected_margin,
        base_offer_cost * taken * offer_cost_multiplier AS expected_offer_cost,
        contact_cost_per_target + expected_offer_cost AS expected_cost,
        expected_margin - expected_cost AS expected_net_benefit,
        expected_net_benefit / nullif(expected_cost, 0) AS expected_roi,
        expected_saves / nullif(expected_cost, 0) AS save_efficiency,
        expected_net_benefit > 0 AS economically_eligible
    FROM (
        SELECT *, unnest((SELECT list(policies) FROM policies), recursive := true) FROM campaign)),
ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY
        CASE objective WHEN 'net_benefit' THEN expected_net_benefit
            WHEN 'saves_per_dollar' THEN save_efficiency ELSE p END DESC NULLS LAST,
        expected_net_benefit DESC, customer_id) AS rank_position
    FROM valued),
queue AS MATERIALIZED (
    SELECT policy_id, rank_position, economically_eligible, capacity,
        round(budget * 1e6)::BIGINT AS funds, round(expected_cost * 1e6)::BIGINT AS price
    FROM ranked),
walk(policy_id, rank_position, outcome, seats, spent) AS (
    SELECT policy_id, 0::BIGINT, '', 0::BIGINT, 0::BIGINT FROM policies
    UNION ALL
    SELECT next.policy_id, next.rank_position,
        CASE WHEN NOT economically_eligible THEN 'non_positive'
             WHEN seats >= capacity THEN 'capacity'
             WHEN spent + price > funds THEN 'budget' ELSE 'selected' END AS verdict,
        seats + if(verdict = 'selected', 1, 0), spent + if(verdict = 'selected', price, 0)
    FROM walk JOIN queue next
        ON next.policy_id = walk.policy_id AND next.rank_position = walk.rank_position + 1),
decided AS (
    SELECT *, outcome = 'selected' AS chosen
    FROM ranked JOIN walk USING (policy_id, rank_position)),
contacts AS (
    SELECT *, seats AS decision_rank, spent / 1e6 AS cumulative_cost,
        CASE WHEN expected_net_benefit >= quantile_cont(expected_net_benefit, 0.75) OVER ()
             THEN 'priority'
             WHEN base_offer_cost <= 30 THEN 'low_cost' ELSE 'targeted' END AS decision_category
    FROM decided WHERE chosen),
summaries AS (
    SELECT policy_id, count(*) FILTER (chosen) AS selected_customers,
        coalesce(sum(expected_cost) FILTER (chosen), 0) AS expected_cost,
        coalesce(sum(expected_saves) FILTER (chosen), 0) AS expected_saves,
        coalesce(sum(expected_margin) FILTER (chosen), 0) AS expected_margin,
        coalesce(sum(expected_net_benefit) FILTER (chosen), 0) AS expected_net_benefit,
        sum(expected_net_benefit) FILTER (chosen) / nullif(sum(expected_cost) FILTER (chosen), 0)
            AS expected_roi,
        count(*) FILTER (outcome = 'non_positive') AS non_positive_customers,
        count(*) FILTER (outcome = 'budget') AS budget_excluded_customers,
        count(*) FILTER (outcome = 'capacity') AS capacity_excluded_customers
    FROM (SELECT policy_id FROM policies) LEFT JOIN decided USING (policy_id) GROUP BY policy_id)
"""


_DEFAULT_DECISION_CTES = _decision_ctes(_policy_sql())
_CANDIDATE_COUNT = "(SELECT count(*) FROM campaign)"

DECISION_ECONOMICS = f"""{_DEFAULT_DECISION_CTES}
SELECT customer_id, expected_saves, expected_margin, expected_offer_cost, expected_cost,
    expected_net_benefit, expected_roi, save_efficiency, economically_eligible
FROM valued
"""

DECISION_RANKING = f"""{_DEFAULT_DECISION_CTES}
SELECT customer_id, rank_position, expected_cost, expected_net_benefit, outcome FROM decided
"""

DECISION_SUMMARY = (
    f"{_DEFAULT_DECISION_CTES} SELECT * EXCLUDE (policy_id) FROM summaries"
)

SCALED_CONTACT_LIST = f"""{_decision_ctes(_policy_sql(f"8 * {_CANDIDATE_COUNT}", f"{_CANDIDATE_COUNT} // 2"))}
SELECT customer_id, decision_rank, decision_category, primary_intervention, expected_cost,
    cumulative_cost, expected_net_benefit
FROM contacts
"""

_SAVE_RATE_POLICIES = " UNION ALL ".join(
    _policy_sql(save_rate=rate) for rate in (0.2, 0.35, 0.5)
)

DECISION_SENSITIVITY = f"""{_decision_ctes(f"SELECT * FROM ({_SAVE_RATE_POLICIES})")}
SELECT CASE policy_id WHEN 0.2 THEN 'Lower' WHEN 0.5 THEN 'Upper' ELSE 'Selected' END AS scenario,
    policy_id::DOUBLE AS incremental_save_rate, * EXCLUDE (policy_id)
FROM summaries
"""

_VALID_POLICIES = f"""
    SELECT *, {_CANDIDATE_COUNT} * budget_per_candidate AS budget,
        {_CANDIDATE_COUNT} * capacity_percent // 100 AS capacity
    FROM decision_policies
    WHERE objective IN ('net_benefit', 'saves_per_dollar', 'churn_risk')
        AND COLUMNS('_rate$') BETWEEN 0 AND 1 AND retention_horizon_months > 0
        AND budget_per_candidate >= 0 AND capacity_percent >= 0
        AND contact_cost_per_target >= 0 AND offer_cost_multiplier >= 0"""

DECISION_POLICY_SWEEP = f"""{_decision_ctes(_VALID_POLICIES)}
SELECT policy_id, selected_customers NOT NULL AS is_valid, summaries.* EXCLUDE (policy_id)
FROM decision_policies LEFT JOIN summaries USING (policy_id)
"""

SELECTION_GOVERNANCE = f"""{_DEFAULT_DECISION_CTES}
SELECT attribute, group_value, count(*) AS eligible_customers,
    count(*) FILTER (chosen) AS selected_customers, avg(chosen::INT) AS selection_rate
FROM (SELECT chosen, gender, senior_citizen FROM decided)
    UNPIVOT (group_value FOR attribute IN (gender, senior_citizen))
GROUP BY attribute, group_value
"""

ANONYMOUS_TOP_CANDIDATES = f"""{_DEFAULT_DECISION_CTES}
SELECT decision_rank, decision_category, customer_value_segment, descriptive_risk_segment,
    primary_intervention, p AS predicted_churn_probability, charge AS monthly_charge,
    expected_cost, expected_net_benefit
FROM contacts WHERE decision_rank <= 25
"""

ACTION_PLAN_METRICS = f"""{_DEFAULT_DECISION_CTES}
SELECT primary_intervention, count(*) AS customers, sum(expected_cost) AS expected_cost,
    sum(expected_saves) AS expected_saves, sum(expected_margin) AS expected_margin,
    sum(expected_net_benefit) AS expected_net_benefit
FROM contacts GROUP BY primary_intervention
"""
