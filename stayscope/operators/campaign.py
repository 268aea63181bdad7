"""Customer targeting and intervention assignment for retention campaigns."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.sql import case_when, holds, literal, named_columns, translate
from stayscope.operators.reshape import create_constant_table
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.operators.segments import SEGMENTS, Segment


@dataclass(frozen=True)
class Intervention:
    """A retention action for a segment, and its cost in dollars if the customer accepts."""

    name: str
    segment: str | None
    base_offer_cost: float
    action: str
    success_measure: str


# Interventions and offer costs in priority order. The last is the fallback for unmatched customers.
INTERVENTIONS = (
    Intervention(
        "high_value_outreach",
        "high_value_high_risk",
        75.0,
        "Have an account specialist call and agree terms that fit the account.",
        "Revenue kept after three and six months",
    ),
    Intervention(
        "early_fiber_assurance",
        "early_fiber_month_to_month",
        40.0,
        "Test the new fiber line, clear open faults and confirm that the plan fits.",
        "Faults closed, and customers who call again",
    ),
    Intervention(
        "early_onboarding",
        "early_tenure_month_to_month",
        25.0,
        "Check in monthly during the first quarter and explain bills and features.",
        "Check-ins completed, and customers kept at six months",
    ),
    Intervention(
        "senior_assistance",
        "senior_high_charge",
        20.0,
        "Go through the bill together and remove services that go unused.",
        "Plans adjusted, and satisfaction afterwards",
    ),
    Intervention(
        "fiber_quality",
        "fiber_month_to_month",
        50.0,
        "Put the line right first, then reward a move to a fixed term.",
        "Moves to a fixed term, and churn against a control group",
    ),
    Intervention(
        "support_bundle",
        "month_to_month_no_support",
        45.0,
        "Give a free spell of premium support that continues on a fixed term.",
        "Support used, and moves to a fixed term",
    ),
    Intervention(
        "city_investigation",
        "focus_city",
        15.0,
        "Ask about local outages and rival offers before discounting anything.",
        "Local causes found, and the city's churn afterwards",
    ),
    Intervention(
        "competitor_response",
        None,
        55.0,
        "Ask what a rival would offer and answer it with speed, data or a device.",
        "Offers accepted, and margin against a control group",
    ),
)

RECOMMENDED_ACTION = translate(
    "primary_intervention", {i.name: i.action for i in INTERVENTIONS}
)


def build_intervention_catalogue(spark: SparkSession) -> DataFrame:
    return create_constant_table(
        spark,
        (
            (priority, *astuple(entry))
            for priority, entry in enumerate(INTERVENTIONS, start=1)
        ),
        "intervention_priority int, primary_intervention string, segment_id string, "
        "base_offer_cost double, recommended_action string, success_measure string",
    )


def assign_interventions(
    scored: DataFrame,
    threshold: float = HIGH_RISK_THRESHOLD,
    keep: Sequence[str] = (),
    segments: Mapping[str, Segment] = SEGMENTS,
) -> DataFrame:
    """Return the active high-risk customers with their assigned interventions.

    ``scored`` is a feature table with a ``probability`` column. Customers are flagged for every
    segment they belong to but get only the first matching intervention, so none is contacted or
    costed twice. ``keep`` lists additional columns to pass through.
    """
    flags = {
        entry.segment: holds(segments[entry.segment].rule)
        for entry in INTERVENTIONS[:-1]
    }

    def first_match_sql(values: Sequence) -> str:
        return case_when(zip(flags, values), otherwise=values[-1])

    return scored.filter(
        f"active_flag = 1 AND probability >= {literal(threshold)}"
    ).select(
        "customer_id",
        *named_columns(
            predicted_churn_probability="probability",
            monthly_charge="coalesce(monthly_charge, 0D)",
            **flags,
            primary_intervention=first_match_sql(
                [entry.name for entry in INTERVENTIONS]
            ),
            intervention_priority=first_match_sql(range(1, len(INTERVENTIONS) + 1)),
            base_offer_cost=first_match_sql(
                [entry.base_offer_cost for entry in INTERVENTIONS]
            ),
        ),
        *keep,
    )
