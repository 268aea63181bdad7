"""Evaluate a pilot by measuring each intervention's retention lift over its control group."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from stayscope.checks import expect, require_unique_customers, require_columns
from stayscope.functions.intervals import CONFIDENCE
from stayscope.functions.sql import literal, named_columns, record, translate
from stayscope.functions.times import timestamp_literal
from stayscope.operators.experiments import (
    pool_effects,
    estimate_stratum_effects,
    add_confidence_interval,
)
from stayscope.schema import UPDATE_ORDER
from stayscope.session import run_concurrently
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import materialize

HORIZON_DAYS = (30, 90, 180, 365)
ALL_INTERVENTIONS = "all"

ASSIGNMENT_COLUMNS = (
    "customer_id",
    "primary_intervention",
    "predicted_churn_probability",
    "arm",
)
# Map assignment columns to the unit columns that the experiment operators expect.
UNIT_EXPRESSIONS = (
    "arm = 'treatment' AS treated",
    "predicted_churn_probability AS covariate",
)

_STRATUM_KEYS = ["horizon_days", "primary_intervention"]

log = logging.getLogger(__name__)


def check_assignment(assignment: DataFrame) -> None:
    """Validate that customers are unique and have a valid arm, intervention and probability."""
    require_columns(assignment, ASSIGNMENT_COLUMNS, "reading a pilot")
    require_unique_customers(assignment, "the assignment")
    rules = {
        "arms are treatment or control": "arm IN ('treatment', 'control')",
        "probabilities lie between 0 and 1": "predicted_churn_probability BETWEEN 0 AND 1",
        "interventions have a name of their own": (
            f"primary_intervention <> {literal(ALL_INTERVENTIONS)}"
        ),
    }
    expect(
        assignment,
        "the assignment",
        {n: f"every(({r}) IS TRUE)" for n, r in rules.items()},
    )


def compute_retention_outcomes(
    assignment: DataFrame, updates: DataFrame, cutoffs: Mapping[int, datetime]
) -> DataFrame:
    """Return the retention outcome for each customer and horizon.

    The outcome is 0 if the latest update before the horizon's cutoff reports churn, otherwise 1.
    """
    require_columns(
        updates, ["customer_id", "churn_label", *UPDATE_ORDER], "reading a pilot"
    )
    churn_aggs = {
        f"churned_{days}": f"""max_by(churn_label = 'Yes', struct({", ".join(UPDATE_ORDER)}))
            FILTER (WHERE changed_at < {timestamp_literal(cutoff)})"""
        for days, cutoff in cutoffs.items()
    }
    latest_status = updates.groupBy("customer_id").agg(*named_columns(**churn_aggs))
    joined = assignment.join(latest_status.hint("merge"), "customer_id", "left")
    horizon_structs = (
        record({"horizon_days": str(days), "outcome": f"if(churned_{days}, 0, 1)"})
        for days in cutoffs
    )
    units = materialize(joined.drop("customer_id"))
    return units.selectExpr(
        "*", *UNIT_EXPRESSIONS, f"inline(array({', '.join(horizon_structs)}))"
    ).drop(*churn_aggs)


def get_horizon_maturity(
    updates: DataFrame, cutoffs: Mapping[int, datetime]
) -> dict[int, bool]:
    """Return whether the update feed has reached each horizon's cutoff."""
    max_changed_at = updates.selectExpr("max(changed_at)").first()[0]
    return {
        days: max_changed_at is not None and max_changed_at >= cutoff
        for days, cutoff in cutoffs.items()
    }


def estimate_effects_with_overall(
    units: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Estimate each intervention's effect and append the pooled effect as an 'all' row."""
    effects = materialize(
        estimate_stratum_effects(units, [*group_keys, "primary_intervention"])
    )
    overall = pool_effects(effects, group_keys).select(
        "*", *named_columns(primary_intervention=literal(ALL_INTERVENTIONS))
    )
    return effects.unionByName(overall)


def _find_single_arm_interventions(assignment: DataFrame) -> DataFrame:
    """Return the interventions that have only one arm and therefore cannot be evaluated."""
    arms = assignment.groupBy("primary_intervention").agg(
        *named_columns(
            only_arm="if(min(arm) = max(arm), min(arm), NULL)", customers="count(*)"
        )
    )
    single_arm = materialize(arms.filter("only_arm IS NOT NULL"))
    if count := single_arm.count():
        log.warning("%d interventions lack an arm and are listed in one_armed", count)
    return single_arm


def evaluate_pilot(
    assignment: DataFrame,
    updates: DataFrame,
    start: date,
    output_dir: str,
    horizon_days: Sequence[int] = HORIZON_DAYS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Measure retention lift over control at each horizon after ``start``, at midnight UTC.

    A customer is retained unless their latest update before the horizon's cutoff reports churn.
    Lift is adjusted for churn risk at assignment, and 'all' weights the interventions by size.
    Until the update feed reaches a horizon's cutoff, ``matured`` is false and its metrics are
    provisional.

    Writes and returns ``lift``. Also writes per-arm retention to ``arms`` and single-arm
    interventions to ``one_armed``. Raises if the assignment has duplicate customers or a missing
    arm, intervention or probability.
    """
    if not horizon_days or min(horizon_days) < 1:
        raise ValueError(
            "there must be at least one horizon, and each of at least one day"
        )
    check_assignment(assignment)
    cutoffs = {
        days: datetime.combine(start, time()) + timedelta(days) for days in horizon_days
    }
    units, single_arm, maturity = run_concurrently(
        assignment.sparkSession,
        lambda: compute_retention_outcomes(
            assignment.select(*ASSIGNMENT_COLUMNS), updates, cutoffs
        ),
        lambda: _find_single_arm_interventions(assignment),
        lambda: get_horizon_maturity(updates, cutoffs),
    )
    lift = add_confidence_interval(
        estimate_effects_with_overall(units, ["horizon_days"]), confidence
    ).selectExpr(
        *_STRATUM_KEYS,
        f"{translate('horizon_days', maturity)} AS matured",
        "units AS customers",
        "outcomes AS retained",
        "control_units AS control_customers",
        "control_outcomes AS control_retained",
        "effect AS lift",
        "covariate_gap AS risk_gap",
        "adjusted_effect AS adjusted_lift",
        "standard_error",
        "ci_lower",
        "ci_upper",
    )
    arms = units.groupBy(*_STRATUM_KEYS, "arm").agg(
        *named_columns(
            customers="count(*)",
            retained="sum(outcome)",
            retention_rate="avg(outcome)",
            mean_probability="avg(covariate)",
        )
    )
    return publish_and_read_first(
        output_dir, lift=lift, arms=arms, one_armed=single_arm
    )
