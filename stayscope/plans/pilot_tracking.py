"""Track a pilot daily and evaluate the model's ranking separately from the treatment effect."""

from datetime import date

from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.intervals import CONFIDENCE
from stayscope.functions.sql import literal, named_columns, translate
from stayscope.functions.times import timestamp_literal
from stayscope.operators.experiments import add_confidence_interval, add_p_value
from stayscope.operators.survival import (
    build_life_tables,
    pool_life_tables,
    add_sequential_test,
)
from stayscope.operators.uplift import (
    STEPS,
    compute_qini_coefficient,
    compute_ranked_gains,
    build_targeting_curve,
)
from stayscope.plans.pilot_results import (
    ALL_INTERVENTIONS,
    ASSIGNMENT_COLUMNS,
    HORIZON_DAYS,
    UNIT_EXPRESSIONS,
    check_assignment,
    get_horizon_maturity,
    compute_retention_outcomes,
)
from stayscope.plans.pilot_safety import REVIEW_DAYS, get_review_period
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import materialize

LAST_DAY = max(HORIZON_DAYS)
VERDICTS = {-1: "lowers churn", 1: "raises churn"}


def _add_first_churn_day(
    assignment: DataFrame, updates: DataFrame, start_sql: str
) -> DataFrame:
    """Add the ``day`` of each assigned customer's first churn event since the pilot started."""
    first_churn = (
        updates.filter(f"churn_label = 'Yes' AND changed_at >= {start_sql}")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                day=f"date_diff(date(min(changed_at)), date({start_sql})) + 1"
            )
        )
    )
    joined = assignment.join(first_churn.hint("merge"), "customer_id", "left")
    return joined.selectExpr("primary_intervention", *UNIT_EXPRESSIONS, "day")


def track_pilot(
    assignment: DataFrame,
    updates: DataFrame,
    start: date,
    output_dir: str,
    last_day: int = LAST_DAY,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Write and return ``progress``: daily retention per arm and sequential test results.

    There is one row per complete day in the feed, up to ``last_day``, for each intervention with
    both arms and for 'all'. Day 1 is ``start``, in UTC. A customer counts as churned from their
    first churn event on or after that date, even if they reactivate, so ``lift`` may differ from
    that of ``evaluate_pilot``.

    It is safe to monitor the table daily and stop an intervention at its first ``verdict``: the
    false positive rate over all days is at most about ``1 - confidence``. Late-arriving events are
    backfilled to their event day on the next run. Assignments are validated as in
    ``evaluate_pilot``.
    """
    period_start, period_end = get_review_period(start, last_day)
    require_columns(
        updates, ["customer_id", "churn_label", "changed_at"], "following a pilot"
    )
    check_assignment(assignment)
    max_changed_at = updates.selectExpr("max(changed_at)").first()[0] or period_start
    days = max((min(max_changed_at, period_end) - period_start).days, 0)

    units = _add_first_churn_day(
        assignment.select(*ASSIGNMENT_COLUMNS), updates, timestamp_literal(period_start)
    )
    life_tables = materialize(build_life_tables(units, ["primary_intervention"], days))
    overall = pool_life_tables(life_tables).select(
        "*", *named_columns(primary_intervention=literal(ALL_INTERVENTIONS))
    )
    results = add_sequential_test(
        life_tables.unionByName(overall), ["primary_intervention"], confidence
    )
    progress = results.selectExpr(
        "primary_intervention",
        "day",
        "treated_at_risk",
        "control_at_risk",
        "treated_events AS treated_churned",
        "control_events AS control_churned",
        "treated_survival AS treated_retention",
        "control_survival AS control_retention",
        "treated_survival - control_survival AS lift",
        "days_gained",
        "hazard_ratio",
        "ratio_lower",
        "ratio_upper",
        "p_value",
        f"{translate('direction', VERDICTS, 'undecided')} AS verdict",
    )
    return publish_and_read_first(output_dir, progress=progress)


def evaluate_targeting(
    assignment: DataFrame,
    updates: DataFrame,
    start: date,
    output_dir: str,
    days: int = REVIEW_DAYS,
    steps: int = STEPS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Write and return ``targeting``: the gain from contacting only the highest-risk customers.

    The model ranks by churn risk, which may not predict treatment response. Each of the ``steps``
    covers a larger share of customers in descending risk order. It reports ``customers_saved``
    after ``days`` days had they all been treated, and the ``advantage`` of their lift over random
    targeting. The last step's lift equals the ``adjusted_lift`` of 'all' in ``evaluate_pilot``,
    whose rules for retention, missing arms and invalid assignments also apply.

    Picking the best of many steps overstates performance, so this also writes ``ranking``: a
    single test, based on the Qini coefficient, of whether lift rises or falls with risk.
    """
    cutoffs = {days: get_review_period(start, days)[1]}
    check_assignment(assignment)
    units = compute_retention_outcomes(
        assignment.select(*ASSIGNMENT_COLUMNS), updates, cutoffs
    )
    ranked_gains = materialize(compute_ranked_gains(units, ["primary_intervention"]))
    matured_sql = f"{literal(get_horizon_maturity(updates, cutoffs)[days])} AS matured"
    targeting = build_targeting_curve(ranked_gains, steps).selectExpr(
        "step",
        matured_sql,
        "lowest AS lowest_probability",
        "units AS customers",
        "share AS customer_share",
        "gain AS customers_saved",
        "effect AS lift",
        "standard_error",
        "advantage",
        "advantage_error",
    )
    ranking = add_p_value(
        add_confidence_interval(compute_qini_coefficient(ranked_gains), confidence)
    ).selectExpr(
        matured_sql,
        "adjusted_effect AS qini",
        "standard_error",
        "ci_lower",
        "ci_upper",
        "p_value",
    )
    return publish_and_read_first(output_dir, targeting=targeting, ranking=ranking)
