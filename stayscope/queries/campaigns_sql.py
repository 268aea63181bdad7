"""DuckDB SQL equivalents of the campaign queries."""

from stayscope.queries.inputs_sql import SCORED, SEGMENT_RULES, union

_SEGMENT_FLAGS = (
    "high_value_high_risk",
    "early_fiber_month_to_month",
    "early_tenure_month_to_month",
    "senior_high_charge",
    "fiber_month_to_month",
    "month_to_month_no_support",
    "focus_city",
)


def build_campaign_sql(scored_relation: str) -> str:
    """Build the campaign subquery from a feature relation with churn probability column ``p``."""
    flag_columns = ", ".join(
        f"coalesce({SEGMENT_RULES[flag]}, false) AS {flag}" for flag in _SEGMENT_FLAGS
    )
    return f"""(
    SELECT *, coalesce(monthly_charge, 0) AS charge, {flag_columns},
        list_position([{", ".join(_SEGMENT_FLAGS)}, true], true) AS intervention_priority,
        ['high_value_outreach', 'early_fiber_assurance', 'early_onboarding', 'senior_assistance',
         'fiber_quality', 'support_bundle', 'city_investigation', 'competitor_response'
        ][intervention_priority] AS primary_intervention,
        [75, 40, 25, 20, 50, 45, 15, 55][intervention_priority]::DOUBLE AS base_offer_cost
    FROM {scored_relation} WHERE churn_label = 'No' AND p >= 0.32)"""


CAMPAIGN = build_campaign_sql(SCORED)


def _scenario_aggregates_sql(
    reach: float = 0.75,
    acceptance: float = 0.5,
    save: float = 0.35,
    horizon_months: int = 12,
    offer_cost_multiplier: float = 1,
) -> str:
    """Build SQL expressions that aggregate per-customer values into scenario metrics."""
    uptake_expr = f"{reach}::DOUBLE * {acceptance}"
    return f"""count(*) AS customers, coalesce(sum(p), 0) AS expected_churners,
        customers * {reach}::DOUBLE AS expected_reached, customers * {uptake_expr} AS expected_acceptors,
        coalesce(sum(p * {uptake_expr} * {save}), 0) AS expected_saves,
        customers * 4::DOUBLE AS contact_cost,
        coalesce(sum(base_offer_cost * {uptake_expr} * {offer_cost_multiplier}), 0) AS offer_cost,
        contact_cost + offer_cost AS campaign_cost,
        coalesce(sum(p * charge * {uptake_expr} * {save} * {horizon_months} * 0.7), 0) AS retained_margin,
        retained_margin - campaign_cost AS net_benefit,
        net_benefit / nullif(campaign_cost, 0) AS roi,
        campaign_cost / nullif(expected_saves, 0) AS cost_per_save"""


_OUTCOME_COLUMNS = """customers, expected_churners, expected_saves, campaign_cost, retained_margin,
    net_benefit, roi"""

CAMPAIGN_ASSIGNMENTS = f"""
SELECT customer_id, p AS predicted_churn_probability, charge AS monthly_charge, {", ".join(_SEGMENT_FLAGS)},
    primary_intervention, intervention_priority, base_offer_cost
FROM {CAMPAIGN}
"""

CAMPAIGN_SCENARIOS = f"""
WITH campaign AS MATERIALIZED {CAMPAIGN}
SELECT 'Conservative' AS scenario, {_scenario_aggregates_sql(0.6, 0.35, 0.25, 6, 1.2)} FROM campaign
UNION ALL SELECT 'Base', {_scenario_aggregates_sql()} FROM campaign
UNION ALL SELECT 'Optimistic', {_scenario_aggregates_sql(0.85, 0.65, 0.5, 18, 0.9)} FROM campaign
"""

SCENARIO_MEASURES = f"""
SELECT scenario, measure, amount FROM ({CAMPAIGN_SCENARIOS})
UNPIVOT (amount FOR measure IN (campaign_cost, retained_margin, net_benefit))
"""

INTERVENTION_ECONOMICS = f"""
SELECT primary_intervention,
    row_number() OVER (ORDER BY net_benefit DESC, primary_intervention)::INT AS benefit_rank,
    {_OUTCOME_COLUMNS}, cost_per_save, monthly_charge_exposure
FROM (
    SELECT primary_intervention, {_scenario_aggregates_sql()}, sum(charge) AS monthly_charge_exposure
    FROM {CAMPAIGN} GROUP BY primary_intervention)
"""


def _matrix_row_sql(save: int) -> str:
    net_benefit_columns = ", ".join(
        f"""coalesce(sum(0.75 * {acceptance_percent} / 100
            * (p * charge * {save} / 100 * 12 * 0.7 - base_offer_cost) - 4), 0)
            AS accept_{acceptance_percent}"""
        for acceptance_percent in range(30, 71, 10)
    )
    return f"SELECT {save} AS save_percent, {net_benefit_columns} FROM campaign"


ACCEPTANCE_SAVE_MATRIX = f"WITH campaign AS MATERIALIZED {CAMPAIGN}" + union(
    map(_matrix_row_sql, range(15, 56, 10))
)

TOP_RISK_CAMPAIGN = f"""
SELECT coalesce(primary_intervention, 'all') AS primary_intervention, {_OUTCOME_COLUMNS}, monthly_revenue
FROM (
    SELECT primary_intervention, {_scenario_aggregates_sql()}, sum(charge) AS monthly_revenue
    FROM (SELECT * FROM {CAMPAIGN} ORDER BY p DESC, customer_id LIMIT 500)
    GROUP BY ROLLUP (primary_intervention))
WHERE customers > 0
"""

RETENTION_STRATEGY_EXPORT = f"""
SELECT coalesce(primary_intervention, 'all') AS primary_intervention, customers, expected_churners,
    average_probability, monthly_charge_exposure, risk_weighted_exposure, total_cltv,
    net_benefit AS base_net_benefit
FROM (
    SELECT primary_intervention, {_scenario_aggregates_sql()}, avg(p) AS average_probability,
        coalesce(sum(charge), 0) AS monthly_charge_exposure,
        coalesce(sum(p * charge), 0) AS risk_weighted_exposure,
        coalesce(sum(cltv), 0)::BIGINT AS total_cltv
    FROM {CAMPAIGN} GROUP BY ROLLUP (primary_intervention))
"""

CAMPAIGN_SIMULATOR = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY p DESC, customer_id) AS place FROM {CAMPAIGN}
), checked AS (
    SELECT *, n * capacity_percent // 100 AS k, reach_rate * acceptance_rate AS taken,
        coalesce(k BETWEEN 1 AND n AND reach_rate BETWEEN 0 AND 1
            AND acceptance_rate BETWEEN 0 AND 1 AND incremental_save_rate BETWEEN 0 AND 1
            AND gross_margin_rate BETWEEN 0 AND 1 AND retention_horizon_months > 0
            AND contact_cost_per_target >= 0 AND offer_cost_multiplier >= 0, false) AS is_valid
    FROM decision_policies, (SELECT count(*) AS n FROM ranked)
), targets AS (
    SELECT * EXCLUDE (primary_intervention), p * taken * incremental_save_rate AS saves,
        unnest([primary_intervention, 'all']) AS primary_intervention
    FROM checked JOIN ranked ON place <= k WHERE is_valid)
SELECT policy_id, primary_intervention, is_valid, count(*) AS customers,
    sum(p) AS expected_churners, sum(saves) AS expected_saves,
    sum(contact_cost_per_target + base_offer_cost * taken * offer_cost_multiplier) AS campaign_cost,
    sum(saves * charge * retention_horizon_months * gross_margin_rate) AS retained_margin,
    retained_margin - campaign_cost AS net_benefit, net_benefit / nullif(campaign_cost, 0) AS roi,
    sum(charge) AS monthly_revenue
FROM targets GROUP BY policy_id, primary_intervention, is_valid
UNION ALL BY NAME
SELECT policy_id, 'all' AS primary_intervention, is_valid FROM checked WHERE NOT is_valid
"""


def build_lift_sql(assignment_relation: str) -> str:
    """Build the pilot lift query from existing assignments, as SQL cannot reproduce the split."""
    return f"""
WITH horizons AS (
    SELECT horizon_days, TIMESTAMP '2024-10-01' + to_days(horizon_days) AS ending,
        EXISTS (FROM subscriber_updates WHERE changed_at >= ending) AS matured
    FROM unnest([30, 90, 180, 365]) days(horizon_days)
), outcomes AS (
    SELECT horizon_days, primary_intervention, matured, arm = 'control' AS control,
        predicted_churn_probability AS p, (churn_label IS DISTINCT FROM 'Yes')::INT AS y
    FROM {assignment_relation} a CROSS JOIN horizons
    LEFT JOIN subscriber_updates u ON u.customer_id = a.customer_id AND changed_at < ending
    QUALIFY row_number() OVER (
        PARTITION BY horizon_days, a.customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), sloped AS (
    SELECT *, if(min(p) OVER stratum = max(p) OVER stratum, 0, regr_slope(y, p) OVER stratum) AS b
    FROM outcomes WINDOW stratum AS (PARTITION BY horizon_days, primary_intervention)
), strata AS (
    SELECT horizon_days, primary_intervention, matured, count(*) AS customers, sum(y) AS retained,
        count_if(control) AS control_customers, sum(y) FILTER (control) AS control_retained,
        avg(y) FILTER (NOT control) - avg(y) FILTER (control) AS lift,
        avg(p) FILTER (NOT control) - avg(p) FILTER (control) AS risk_gap,
        lift - any_value(b) * risk_gap AS adjusted_lift,
        sqrt(var_samp(y - b * p) * (1 / count_if(NOT control) + 1 / control_customers))
            AS standard_error
    FROM sloped GROUP BY 1, 2, 3 HAVING bool_or(control) AND bool_or(NOT control)
), weighted AS (
    SELECT *, customers / sum(customers) OVER (PARTITION BY horizon_days) AS share FROM strata
)
SELECT *, adjusted_lift - 1.959963984540054 * standard_error AS ci_lower,
    adjusted_lift + 1.959963984540054 * standard_error AS ci_upper
FROM (
    FROM strata UNION ALL
    SELECT horizon_days, 'all', matured, sum(customers), sum(retained), sum(control_customers),
        sum(control_retained), sum(share * lift), sum(share * risk_gap), sum(share * adjusted_lift),
        sqrt(sum((share * standard_error) ** 2))
    FROM weighted GROUP BY horizon_days, matured)
"""


# The next two templates take the pilot assignment relation via the ``assignment`` placeholder.
DAILY_RETENTION_AND_EVIDENCE = """
WITH days AS (
    SELECT day::INT AS day, TIMESTAMP '2024-10-01' + to_days(day::INT) AS ending
    FROM range(1, 366) numbers(day) WHERE ending <= (SELECT max(changed_at) FROM subscriber_updates)
), members AS (
    SELECT primary_intervention, arm = 'treatment' AS treated, coalesce((
        SELECT min(changed_at) FROM subscriber_updates u WHERE u.customer_id = a.customer_id
            AND churn_label = 'Yes' AND changed_at >= '2024-10-01'), 'infinity') AS left_at
    FROM {assignment} a
), strata AS (
    SELECT primary_intervention, day, count(*) AS size,
        count_if(treated AND left_at >= ending - INTERVAL 1 DAY) AS n1,
        count_if(NOT treated AND left_at >= ending - INTERVAL 1 DAY) AS n0,
        n1 - count_if(treated AND left_at >= ending) AS d1,
        n0 - count_if(NOT treated AND left_at >= ending) AS d0,
        (n1 - d1) / count_if(treated) AS s1, (n0 - d0) / count_if(NOT treated) AS s0,
        if(n1 * n0 = 0, 0, (d1 * n0 - d0 * n1) / (n1 + n0)) AS excess,
        if(n1 * n0 = 0, 0, n1 * n0 * (d1 + d0) * (n1 + n0 - d1 - d0)
            / ((n1 + n0) ** 2 * (n1 + n0 - 1))) AS variance
    FROM members, days GROUP BY 1, 2 HAVING bool_or(treated) AND bool_or(NOT treated)
), running AS (
    SELECT *, sum(s1 - s0) OVER so_far AS days_gained, sum(excess) OVER so_far AS u,
        nullif(sum(variance) OVER so_far, 0) AS v
    FROM (
        FROM strata UNION ALL
        SELECT 'all', day, sum(size), sum(n1), sum(n0), sum(d1), sum(d0), weighted_avg(s1, size),
            weighted_avg(s0, size), sum(excess), sum(variance)
        FROM strata GROUP BY day)
    WINDOW so_far AS (PARTITION BY primary_intervention ORDER BY day)
), bounded AS (
    SELECT *, sqrt((v + 1 / 0.09) * ln(400 * (1 + 0.09 * v))) AS boundary,
        sqrt(1 + 0.09 * v) * exp(-u * u / (2 * (v + 1 / 0.09))) AS p
    FROM running
)
SELECT primary_intervention, day, n1 AS treated_at_risk, n0 AS control_at_risk,
    d1 AS treated_churned, d0 AS control_churned, s1 AS treated_retention, s0 AS control_retention,
    s1 - s0 AS lift, days_gained, exp(u / v) AS hazard_ratio,
    exp((u - boundary) / v) AS ratio_lower,
    nullif(exp((u + boundary) / v), 'infinity') AS ratio_upper,
    least(min(p) OVER so_far, 1) AS p_value,
    coalesce(arg_min(if(u < 0, 'lowers churn', 'raises churn'), day)
        FILTER (abs(u) >= boundary) OVER so_far, 'undecided') AS verdict
FROM bounded WINDOW so_far AS (PARTITION BY primary_intervention ORDER BY day)
"""

TOP_RISK_LIFT = """
WITH outcomes AS (
    SELECT primary_intervention, arm, predicted_churn_probability AS p,
        (churn_label IS DISTINCT FROM 'Yes')::INT AS y
    FROM {assignment} a
    LEFT JOIN subscriber_updates u ON u.customer_id = a.customer_id AND changed_at < '2024-10-31'
    QUALIFY row_number() OVER (
        PARTITION BY a.customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), gains AS (
    SELECT p, if(arm = 'control', -1, 1) * count(*) OVER stratum
        / count(*) OVER (PARTITION BY primary_intervention, arm)
        * (y - avg(y) OVER stratum - (p - avg(p) OVER stratum)
            * if(min(p) OVER stratum = max(p) OVER stratum, 0, regr_slope(y, p) OVER stratum)) AS g
    FROM outcomes WINDOW stratum AS (PARTITION BY primary_intervention)
    QUALIFY count(DISTINCT arm) OVER stratum = 2
), placed AS (
    SELECT *, (rank() OVER (ORDER BY p DESC) - 1) * 20 // count(*) OVER () + 1 AS first_step
    FROM gains
), sides AS (
    SELECT *, first_step <= step AS top
    FROM placed, (SELECT DISTINCT first_step AS step FROM placed)
)
SELECT step, EXISTS (FROM subscriber_updates WHERE changed_at >= '2024-10-31') AS matured,
    min(p) FILTER (top) AS lowest_probability, count_if(top) AS customers,
    customers / count(*) AS customer_share, sum(g) FILTER (top) AS customers_saved,
    avg(g) FILTER (top) AS lift, sqrt(var_samp(g) FILTER (top) / customers) AS standard_error,
    lift - avg(g) AS advantage,
    if(bool_and(top), 0, (1 - customer_share)
        * sqrt(standard_error ** 2 + var_samp(g) FILTER (NOT top) / count_if(NOT top)))
        AS advantage_error
FROM sides GROUP BY step
"""
