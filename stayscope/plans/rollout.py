"""Make rollout decisions by costing the campaign with measured rather than assumed save rates.

The scenarios assume that reach, acceptance and the save rate together prevent some share of the
expected churn. A pilot measures that share directly as the relative risk reduction: one minus the
ratio of treatment to control churn rates. Unlike a rate difference, the ratio can be extrapolated
from a short pilot to the prediction horizon of the risk scores, provided that the effect persists.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.intervals import CONFIDENCE, critical_value, rate_ratio_bounds
from stayscope.functions.sql import case_when, literal, named_columns
from stayscope.operators.economics import (
    BASE_ASSUMPTIONS,
    VALUE_INPUT_COLUMNS,
    Assumptions,
    summarize_interventions,
)
from stayscope.operators.upserts import get_latest_per_key
from stayscope.sources.outputs import publish_and_read_first

POWER = 0.8

_HORIZON_COLUMNS = ("primary_intervention", "horizon_days", "matured")
_COUNT_COLUMNS = ("customers", "retained", "control_customers", "control_retained")
_DECISION_RULES = (
    ("horizon_days IS NULL", "untested"),
    ("NOT matured", "wait"),
    ("net_benefit_lower > 0", "scale"),
    ("net_benefit_upper < 0", "stop"),
)


def _estimate_prevented_churn(lift: DataFrame, confidence: float) -> DataFrame:
    """Estimate the share of churn prevented by each intervention.

    Uses the longest matured horizon, or the shortest horizon if none has matured.
    """
    ranked = lift.select(
        "*", *named_columns(preference="if(matured, horizon_days, -horizon_days)")
    )
    lower, upper = rate_ratio_bounds(
        "lost", "treated", "control_lost", "controls", confidence
    )
    return get_latest_per_key(ranked, "primary_intervention", ["preference"]).select(
        *_HORIZON_COLUMNS,
        *named_columns(
            pilot_customers="customers",
            controls="control_customers",
            treated="customers - controls",
            control_lost="controls - control_retained",
            lost="customers - retained - control_lost",
            # Use the same 0.5 continuity correction as the bounds so the estimate lies within them.
            control_churn="(control_lost + 0.5D) / (controls + 0.5D)",
            prevented_share="1 - (lost + 0.5D) / (treated + 0.5D) / control_churn",
            prevented_lower=f"1 - {upper}",
            prevented_upper=f"1 - {lower}",
        ),
    )


def required_sample_size_sql(
    share: str, control_churn: str, confidence: float, power: float
) -> str:
    """Return SQL for the total sample size needed to detect a prevented ``share`` of churn.

    Assumes equal-sized arms. The expression is null unless ``share`` is in (0, 1].
    """
    if not 0.5 <= power < 1:
        raise ValueError("power must be at least 0.5 and under 1")
    z = literal(critical_value(confidence) + NormalDist().inv_cdf(power))
    rates = (control_churn, f"({control_churn} * (1 - {share}))")
    variance = " + ".join(f"{rate} * (1 - {rate})" for rate in rates)
    arm_size = (
        f"try_divide({z} * {z} * ({variance}), pow({control_churn} * {share}, 2))"
    )
    return f"if({share} > 0 AND {share} <= 1, try_multiply(2, ceil({arm_size})), NULL)"


def plan_rollout(
    campaign: DataFrame,
    lift: DataFrame,
    output_dir: str,
    assumptions: Assumptions = BASE_ASSUMPTIONS,
    confidence: float = CONFIDENCE,
    power: float = POWER,
) -> DataFrame:
    """Write and return ``rollout``: a decision for each intervention in the campaign.

    ``lift`` is the output of ``evaluate_pilot``. The decision is 'scale' if the confidence interval
    for net benefit is entirely positive, 'stop' if it is entirely negative, and 'continue' the
    pilot otherwise. It is 'wait' until a horizon has matured, and 'untested' without pilot results.

    Costs, margin and the retention horizon still come from ``assumptions``. ``measured_save_rate``
    is the save rate implied by the pilot at the assumed reach and acceptance rates; it is negative
    if treatment churn exceeds control churn. ``pilot_customers_needed`` is the sample size required
    to detect the break-even effect with the given ``power``.
    """
    require_columns(
        campaign, ["primary_intervention", *VALUE_INPUT_COLUMNS], "a rollout"
    )
    require_columns(lift, [*_HORIZON_COLUMNS, *_COUNT_COLUMNS], "a rollout")
    take_up_rate = literal(float(assumptions.reach_rate * assumptions.acceptance_rate))
    margin_factor = literal(
        float(assumptions.retention_horizon_months * assumptions.gross_margin_rate)
    )
    planned = summarize_interventions(campaign, assumptions).selectExpr(
        "primary_intervention",
        "customers",
        "campaign_cost",
        "net_benefit AS planned_net_benefit",
        f"risk_weighted_exposure * {margin_factor} AS margin_at_risk",
    )
    bounds_sql = "margin_at_risk * prevented_lower, margin_at_risk * prevented_upper"
    sample_size_sql = required_sample_size_sql(
        "break_even_share", "control_churn", confidence, power
    )
    measured = planned.join(
        _estimate_prevented_churn(lift, confidence), "primary_intervention", "left"
    )
    rollout = measured.select(
        *planned.columns,
        "horizon_days",
        "pilot_customers",
        "prevented_share",
        "prevented_lower",
        "prevented_upper",
        *named_columns(
            break_even_share="if(margin_at_risk > 0, campaign_cost / margin_at_risk, NULL)",
            measured_save_rate=f"try_divide(prevented_share, {take_up_rate})",
            net_benefit="margin_at_risk * prevented_share - campaign_cost",
            net_benefit_lower=f"least({bounds_sql}) - campaign_cost",
            net_benefit_upper=f"greatest({bounds_sql}) - campaign_cost",
            pilot_customers_needed=sample_size_sql,
            decision=case_when(_DECISION_RULES, "continue"),
        ),
    )
    return publish_and_read_first(output_dir, rollout=rollout)
