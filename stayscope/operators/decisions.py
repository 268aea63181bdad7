"""Build a contact list from a campaign under budget and capacity constraints.

Selection reads the campaign more than once, so pass a materialized or checkpointed DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stayscope.checks import require_columns
from stayscope.functions.sql import Scalar, case_when, literal, named_columns, total
from stayscope.operators.admission import select_within_limits
from stayscope.operators.campaign import RECOMMENDED_ACTION
from stayscope.operators.economics import (
    BASE_ASSUMPTIONS,
    CUSTOMER_VALUE_FORMULAS,
    VALUE_INPUT_COLUMNS,
    Assumptions,
)
from stayscope.operators.ordering import add_row_numbers, add_running_totals
from stayscope.operators.quantiles import compute_exact_quantiles
from stayscope.operators.reshape import (
    create_constant_table,
    group_by_each,
    cross_join_settings,
    add_summary_columns,
)

# The column each objective ranks by, in descending order.
OBJECTIVES = {
    "net_benefit": "expected_net_benefit",
    "saves_per_dollar": "save_efficiency",
    "churn_risk": "predicted_churn_probability",
}
# Ascending sort keys that ``decide`` adds: objective, then net benefit, then ID.
RANK_ORDER = ("objective_key", "benefit_key", "customer_id")

PRIORITY_QUANTILE = 0.75
LOW_COST_OFFER = 30
SAVE_RATE_SWING = 0.15
PLAUSIBLE_SAVE_RATES = (0.05, 0.90)

_IS_SELECTED = "outcome = 'selected'"
_AMOUNT_COLUMNS = (
    "expected_cost",
    "expected_saves",
    "expected_margin",
    "expected_net_benefit",
)
SUMMARY_AGGREGATES = {
    "selected_customers": f"count_if({_IS_SELECTED})",
    **{amount: total(amount, _IS_SELECTED) for amount in _AMOUNT_COLUMNS},
    "expected_roi": (
        f"try_divide({total('expected_net_benefit', _IS_SELECTED)},"
        f" {total('expected_cost', _IS_SELECTED)})"
    ),
    "non_positive_customers": "count_if(outcome = 'non_positive')",
    "budget_excluded_customers": "count_if(outcome = 'budget')",
    "capacity_excluded_customers": "count_if(outcome = 'capacity')",
}


@dataclass(frozen=True)
class Policy:
    """The budget, contact capacity and ranking objective used to select customers."""

    budget: float = 15_000.0
    capacity: int = 500
    objective: str = "net_benefit"
    assumptions: Assumptions = BASE_ASSUMPTIONS

    def __post_init__(self) -> None:
        if not 0 <= self.budget < math.inf:
            raise ValueError(
                f"budget must be finite and not negative, but is {self.budget}"
            )
        if not isinstance(self.capacity, int) or self.capacity < 0:
            raise ValueError(
                f"capacity must be a count of customers, but is {self.capacity}"
            )
        if self.objective not in OBJECTIVES:
            raise ValueError(f"objective must be one of {', '.join(OBJECTIVES)}")

    def settings(self) -> dict[str, Scalar]:
        limits = {"budget": float(self.budget), "capacity": self.capacity}
        return {**limits, "objective": self.objective, **self.assumptions.settings()}


DEFAULT_POLICY = Policy()


def apply_policies(campaign: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Compute each customer's values and ``outcome`` under a few policies, indexed by ``plan``."""
    require_columns(campaign, VALUE_INPUT_COLUMNS, "deciding on a campaign")
    campaign = campaign.drop(*CUSTOMER_VALUE_FORMULAS)
    settings = (
        {"plan": plan, **policy.settings()} for plan, policy in enumerate(policies)
    )
    cases = " ".join(
        f"WHEN {literal(name)} THEN {column}" for name, column in OBJECTIVES.items()
    )
    candidates = cross_join_settings(campaign, settings).select(
        "plan",
        *campaign.columns,
        *named_columns(
            **CUSTOMER_VALUE_FORMULAS,
            objective_key=f"coalesce(-(CASE objective {cases} END), {literal(math.inf)})",
            benefit_key="-expected_net_benefit",
        ),
    )
    limits = {
        plan: (policy.budget, policy.capacity) for plan, policy in enumerate(policies)
    }
    return select_within_limits(candidates, RANK_ORDER, limits)


def decide(campaign: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each customer's values and set ``outcome`` to 'selected' or the exclusion reason.

    Customers who are unprofitable to contact are never selected. A customer whose cost exceeds the
    remaining budget is skipped, and cheaper, lower-ranked customers may still be selected.
    """
    return apply_policies(campaign, [policy]).drop("plan")


def rank(decisions: DataFrame) -> DataFrame:
    """Add each customer's ``rank_position`` in the policy's selection order."""
    return add_row_numbers(decisions, RANK_ORDER, "rank_position")


def contact_list(decisions: DataFrame) -> DataFrame:
    """Return the selected customers with ``decision_rank``, ``cumulative_cost`` and a category.

    The top quartile by net benefit is 'priority'. The rest are 'low_cost' if their offer costs at
    most ``LOW_COST_OFFER``, and 'targeted' otherwise.
    """
    selected = decisions.filter(_IS_SELECTED)
    ranked = add_running_totals(
        selected.withColumn("seat", lit(1)), RANK_ORDER, ["seat", "expected_cost"]
    )
    cutoff = compute_exact_quantiles(
        selected, ["expected_net_benefit"], {"cutoff": PRIORITY_QUANTILE}
    )
    categories = [
        ("expected_net_benefit >= cutoff", "priority"),
        (f"base_offer_cost <= {LOW_COST_OFFER}", "low_cost"),
    ]
    return add_summary_columns(ranked, cutoff.select("cutoff")).select(
        *selected.drop("outcome", "objective_key", "benefit_key").columns,
        *named_columns(
            decision_rank="running_seat",
            cumulative_cost="running_expected_cost",
            decision_category=case_when(categories, "targeted"),
        ),
    )


def get_anonymized_candidates(contacts: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the first ``top_n`` contacts by rank, without ID, location or demographic columns."""
    return contacts.filter(col("decision_rank") <= top_n).select(
        "decision_rank",
        "decision_category",
        "customer_value_segment",
        "descriptive_risk_segment",
        "primary_intervention",
        "predicted_churn_probability",
        "monthly_charge",
        "expected_cost",
        "expected_net_benefit",
    )


def summarize(decisions: DataFrame) -> DataFrame:
    """Return one row with the selection's costs and returns, and exclusion counts by reason."""
    return decisions.select(*named_columns(**SUMMARY_AGGREGATES))


def summarize_policies(
    campaign: DataFrame, policies: Sequence[Policy], labels: DataFrame
) -> DataFrame:
    """Return the ``summarize`` metrics for a few policies, joined to ``labels`` on ``plan``."""
    outcomes = apply_policies(campaign, policies).unionByName(
        labels.select("plan"), allowMissingColumns=True
    )
    return labels.join(
        outcomes.groupBy("plan").agg(*named_columns(**SUMMARY_AGGREGATES)), "plan"
    ).drop("plan")


def compute_save_rate_sensitivity(
    campaign: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    save_rates: Sequence[float] | None = None,
) -> DataFrame:
    """Rerun the selection per save rate: by default the policy's rate, one lower and one higher."""
    base_rate = policy.assumptions.incremental_save_rate
    if save_rates is None:
        min_rate, max_rate = PLAUSIBLE_SAVE_RATES
        lower = round(base_rate - SAVE_RATE_SWING, 9)
        upper = round(base_rate + SAVE_RATE_SWING, 9)
        save_rates = sorted({max(lower, min_rate), base_rate, min(upper, max_rate)})
    policies = [
        replace(
            policy, assumptions=replace(policy.assumptions, incremental_save_rate=rate)
        )
        for rate in save_rates
    ]
    labels = create_constant_table(
        campaign.sparkSession,
        (
            (
                plan,
                (
                    "Lower"
                    if rate < base_rate
                    else "Upper" if rate > base_rate else "Selected"
                ),
                rate,
            )
            for plan, rate in enumerate(save_rates)
        ),
        "plan int, scenario string, incremental_save_rate double",
    )
    return summarize_policies(campaign, policies, labels)


def action_plan(decisions: DataFrame) -> DataFrame:
    """Aggregate selected customers by intervention, with its recommended action and no IDs."""
    return (
        decisions.filter(_IS_SELECTED)
        .groupBy("primary_intervention")
        .agg(
            *named_columns(
                customers="count(*)",
                **{amount: f"sum({amount})" for amount in _AMOUNT_COLUMNS},
            )
        )
        .withColumn("recommended_action", expr(RECOMMENDED_ACTION))
    )


def compute_selection_rates(
    decisions: DataFrame, attributes: Sequence[str] = ("gender", "senior_citizen")
) -> DataFrame:
    """Return the selection rate of campaign customers in each demographic group."""
    aggregates = named_columns(
        eligible_customers="count(*)",
        selected_customers=f"count_if({_IS_SELECTED})",
        selection_rate="selected_customers / eligible_customers",
    )
    return group_by_each(
        decisions,
        attributes,
        "string",
        aggregates,
        name="attribute",
        value="group_value",
    ).filter("group_value IS NOT NULL")
