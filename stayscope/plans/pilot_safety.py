"""Check a pilot for guardrail violations and heterogeneous treatment effects before rollout.

All analyses are intention-to-treat: customers count in their assigned arm, whether or not they were
reached or retained. Filtering on post-assignment events would break the randomisation.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from stayscope.checks import expect, require_unique_customers, require_columns
from stayscope.functions.bands import Bands
from stayscope.functions.intervals import CONFIDENCE
from stayscope.functions.sql import (
    any_true,
    holds,
    literal,
    named_columns,
    record,
    translate,
)
from stayscope.functions.times import timestamp_literal
from stayscope.operators.associations import add_adjusted_p_values
from stayscope.operators.experiments import (
    pool_effects,
    estimate_stratum_effects,
    add_heterogeneity_test,
    add_confidence_interval,
    add_p_value,
)
from stayscope.operators.fairness import AUDITED_ATTRIBUTES
from stayscope.operators.features import SERVICES
from stayscope.plans.pilot_results import (
    ASSIGNMENT_COLUMNS,
    UNIT_EXPRESSIONS,
    check_assignment,
    get_horizon_maturity,
    compute_retention_outcomes,
    estimate_effects_with_overall,
)
from stayscope.schema import UPDATE_ORDER
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import materialize

REVIEW_DAYS = 30

_CONTRACT_MONTHS = {"Month-to-Month": 1, "One Year": 12, "Two Year": 24}

# Each guardrail is a SQL predicate on a customer's `opening` and `closing` state for a period.
GUARDRAILS = {
    "bill_reduced": "closing.monthly_charge < opening.monthly_charge",
    "contract_shortened": " < ".join(
        translate(f"{boundary}.contract", _CONTRACT_MONTHS)
        for boundary in ("closing", "opening")
    ),
    "service_dropped": any_true(
        f"opening.{s} = 'Yes' AND closing.{s} = 'No'" for s in SERVICES
    ),
    "satisfaction_fell": "closing.satisfaction_score < opening.satisfaction_score",
}
GUARDRAIL_COLUMNS = ("monthly_charge", "contract", "satisfaction_score", *SERVICES)

PREDICTED_RISK_BANDS = Bands(
    "predicted_churn_probability",
    (0.5, 0.7),
    ("under 50%", "50% to under 70%", "70% or more"),
    upper_inclusive=False,
)
COMPARED_ATTRIBUTES = (*AUDITED_ATTRIBUTES, "risk_band")

log = logging.getLogger(__name__)


def get_review_period(start: date, days: int) -> tuple[datetime, datetime]:
    """Return the start and end timestamps, at midnight, of a pilot's first ``days`` days."""
    if days < 1:
        raise ValueError("a pilot is reviewed after at least one day")
    period_start = datetime.combine(start, time())
    return period_start, period_start + timedelta(days)


def _join_snapshot(
    assignment: DataFrame, snapshot: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The assigned customers with some snapshot columns; each must be in the snapshot once."""
    check_assignment(assignment)
    require_columns(snapshot, ["customer_id", *columns], "reviewing a pilot")
    lookup = snapshot.select("customer_id", *columns, *named_columns(_known="true"))
    cohort = materialize(
        assignment.select(*ASSIGNMENT_COLUMNS).join(lookup, "customer_id", "left")
    )
    expect(
        cohort,
        "the pilot",
        {"all its customers are in the snapshot": "every(_known IS TRUE)"},
    )
    require_unique_customers(cohort, "the snapshot")
    return cohort.drop("_known")


def _add_opening_and_closing_state(
    cohort: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    period: Sequence[datetime],
) -> DataFrame:
    """Add ``opening`` and ``closing`` structs of ``columns`` just before each period boundary."""
    state_sql = f"struct({', '.join(f'`{column}`' for column in columns)})"
    state_aggs = {
        boundary: f"""max_by({state_sql}, struct({", ".join(UPDATE_ORDER)}))
            FILTER (WHERE changed_at < {timestamp_literal(cutoff)})"""
        for boundary, cutoff in zip(("opening", "closing"), period)
    }
    by_customer = updates.filter(
        f"changed_at < {timestamp_literal(period[1])}"
    ).groupBy("customer_id")
    joined = cohort.join(
        by_customer.agg(*named_columns(**state_aggs)).hint("merge"),
        "customer_id",
        "left",
    )
    return joined.selectExpr(
        *ASSIGNMENT_COLUMNS, *(f"coalesce({s}, {state_sql}) AS {s}" for s in state_aggs)
    )


def check_guardrails(
    assignment: DataFrame,
    snapshot: DataFrame,
    updates: DataFrame,
    start: date,
    output_dir: str,
    days: int = REVIEW_DAYS,
    guardrails: Mapping[str, str] = GUARDRAILS,
    columns: Sequence[str] = GUARDRAIL_COLUMNS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Write and return ``guardrails``: the excess violation rate of treatment over control.

    Each guardrail has one row per intervention with both arms, plus an 'all' row. Like lift,
    ``excess`` is adjusted for baseline risk. ``alarm`` flags a positive excess that is significant
    at a false discovery rate of ``1 - confidence`` across all rows. This is a fixed-horizon test,
    so choose ``days`` in advance; metrics are provisional until ``matured`` is true. A guardrail
    violated for no customers, or for all of them, has zero variance and no confidence interval.

    Predicates may reference ``columns``, and a null result is not a violation. The assignment is
    validated as in ``evaluate_pilot``, and each customer must appear in the snapshot exactly once.
    """
    if not guardrails:
        raise ValueError("there must be at least one guardrail")
    period = get_review_period(start, days)
    require_columns(
        updates, ["customer_id", *UPDATE_ORDER, *columns], "reviewing a pilot"
    )
    cohort = _join_snapshot(assignment, snapshot, columns)
    guardrail_structs = (
        record({"guardrail": literal(name), "outcome": f"int({holds(condition)})"})
        for name, condition in guardrails.items()
    )
    units = _add_opening_and_closing_state(cohort, updates, columns, period).selectExpr(
        "primary_intervention",
        *UNIT_EXPRESSIONS,
        f"inline(array({', '.join(guardrail_structs)}))",
    )
    effects = add_confidence_interval(
        estimate_effects_with_overall(materialize(units), ["guardrail"]), confidence
    )
    results = add_adjusted_p_values(add_p_value(effects), 1 - confidence).selectExpr(
        "guardrail",
        "primary_intervention",
        f"{literal(get_horizon_maturity(updates, {days: period[1]})[days])} AS matured",
        "units AS customers",
        "outcomes AS harmed",
        "control_units AS control_customers",
        "control_outcomes AS control_harmed",
        "adjusted_effect AS excess",
        "if(standard_error > 0, ci_lower, NULL) AS ci_lower",
        "if(standard_error > 0, ci_upper, NULL) AS ci_upper",
        "p_value",
        "adjusted_p_value",
        "significant_after_fdr AND adjusted_effect > 0 AS alarm",
    )
    published = publish_and_read_first(output_dir, guardrails=results)
    if alarm_count := published.filter("alarm").count():
        log.warning(
            "%d guardrail tests show harm to the treated customers", alarm_count
        )
    return published


def compare_groups(
    assignment: DataFrame,
    features: DataFrame,
    updates: DataFrame,
    start: date,
    output_dir: str,
    days: int = REVIEW_DAYS,
    attributes: Sequence[str] = COMPARED_ATTRIBUTES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Write and return ``group_lift``: the retention lift for each segment of each attribute.

    Attributes are columns of the pre-pilot feature table, or ``risk_band``, which shows whether
    the highest-risk customers also respond to treatment. Comparisons are stratified by
    intervention, so a segment only includes interventions in which it has both arms. Null
    attribute values are excluded. ``heterogeneity_p_value`` tests for equal lift across an
    attribute's ``comparable`` segments. Inputs are validated as in ``check_guardrails``.
    """
    if not attributes:
        raise ValueError("there must be at least one attribute")
    attributes, cutoffs = list(dict.fromkeys(attributes)), {
        days: get_review_period(start, days)[1]
    }
    cohort = _join_snapshot(
        assignment, features, [a for a in attributes if a != "risk_band"]
    )
    segment_structs = (
        record({"attribute": literal(a), "segment": f"string(`{a}`)"})
        for a in attributes
    )
    cohort = cohort.select(
        "*", *named_columns(risk_band=PREDICTED_RISK_BANDS.label())
    ).select(
        *ASSIGNMENT_COLUMNS,
        *named_columns(groups=f"array({', '.join(segment_structs)})"),
    )
    units = compute_retention_outcomes(cohort, updates, cutoffs).selectExpr(
        "*", "inline(groups)"
    )
    group_keys = ["attribute", "segment"]
    strata = estimate_stratum_effects(
        units.filter("segment IS NOT NULL"), [*group_keys, "primary_intervention"]
    )
    effects = materialize(
        add_confidence_interval(pool_effects(strata, group_keys), confidence)
    )
    lift = add_heterogeneity_test(effects, ["attribute"]).selectExpr(
        *group_keys,
        f"{literal(get_horizon_maturity(updates, cutoffs)[days])} AS matured",
        "units AS customers",
        "outcomes AS retained",
        "control_units AS control_customers",
        "control_outcomes AS control_retained",
        "adjusted_effect AS adjusted_lift",
        "standard_error",
        "ci_lower",
        "ci_upper",
        "comparable",
        "heterogeneity_p_value",
    )
    return publish_and_read_first(output_dir, group_lift=lift)
