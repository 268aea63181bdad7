"""Overlapping risk segments and lifecycle cohorts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, row_number

from stayscope.functions.sql import literal, named_columns, total
from stayscope.operators.features import TENURE_BANDS
from stayscope.operators.ordering import small_table_window
from stayscope.operators.reshape import (
    create_constant_table,
    group_by_each,
    summarize_each,
)

# The city whose churn is under investigation.
FOCUS_CITY = "Port Velmora"


@dataclass(frozen=True)
class Segment:
    """A customer segment defined by a SQL predicate on the feature table, with retention advice."""

    rule: str
    advice: str = ""


_IS_MONTH_TO_MONTH = "contract = 'Month-to-Month'"
_IS_FIBER = "internet_type = 'Fiber Optic'"

SEGMENTS = {
    "month_to_month_no_support": Segment(
        f"{_IS_MONTH_TO_MONTH} AND premium_tech_support = 'No'",
        "Let them try premium support, then talk about a fixed term.",
    ),
    "fiber_month_to_month": Segment(
        f"{_IS_FIBER} AND {_IS_MONTH_TO_MONTH}",
        "Find out how the line performs before asking for a commitment.",
    ),
    "high_value_high_risk": Segment(
        "customer_value_segment IN ('High Value', 'Premium Value') "
        "AND descriptive_risk_points >= 3",
        "Have a person call: these accounts cost the most to lose.",
    ),
    "early_tenure_month_to_month": Segment(
        f"{_IS_MONTH_TO_MONTH} AND tenure_in_months <= 6",
        "Guide them through their first bills and settings.",
    ),
    "early_fiber_month_to_month": Segment(
        f"{_IS_FIBER} AND {_IS_MONTH_TO_MONTH} AND tenure_in_months <= 12",
        "Follow up on the installation and clear faults quickly.",
    ),
    "senior_high_charge": Segment(
        "senior_citizen = 'Yes' AND monthly_charge >= 90",
        "Go through the bill together and drop what they do not use.",
    ),
    "focus_city": Segment(
        f"city = {literal(FOCUS_CITY)}",
        "Look for a local cause, such as outages or a rival's campaign.",
    ),
}

# Heat-map column names and their customer filter conditions.
MATRIX_COLUMNS = {
    "month_to_month": _IS_MONTH_TO_MONTH,
    "one_year": "contract = 'One Year'",
    "two_year": "contract = 'Two Year'",
    "no_internet": "internet_type = 'No Internet'",
    "dsl": "internet_type = 'DSL'",
    "cable": "internet_type = 'Cable'",
    "fiber_optic": _IS_FIBER,
}


def outcome_aggregates() -> list[Column]:
    """Return aggregates for total, churned and active customer counts and the churn rate."""
    return named_columns(
        customers="count(*)",
        churned_customers="sum(churn_flag)",
        active_customers="sum(active_flag)",
        observed_churn_rate="sum(churn_flag) / count(*)",
    )


def rank_segments(
    features: DataFrame, segments: Mapping[str, Segment] = SEGMENTS
) -> DataFrame:
    """Aggregate all segments in one scan and rank them by monthly revenue at risk.

    Revenue at risk is the churn rate times the monthly charges of active customers. Segments
    overlap, so their metrics are not additive. Pass ``SEGMENTS | {...}`` to add custom segments.
    """

    def build_summary(
        position: int, segment_id: str, segment: Segment
    ) -> dict[str, str]:
        is_active = f"({segment.rule}) AND active_flag = 1"
        customer_count = f"count_if({segment.rule})"
        churned_count = total("churn_flag", segment.rule)
        return {
            "place": literal(position),
            "segment_id": literal(segment_id),
            "customers": customer_count,
            "churned_customers": churned_count,
            "active_customers": f"count_if({is_active})",
            "observed_churn_rate": f"try_divide({churned_count}, {customer_count})",
            "active_monthly_charge_exposure": total("monthly_charge", is_active),
            "active_cltv": total("cltv", is_active),
            "definition": literal(segment.rule),
            "advice": literal(segment.advice),
        }

    segment_stats = summarize_each(
        features,
        (
            build_summary(position, *entry)
            for position, entry in enumerate(segments.items())
        ),
    )
    revenue_at_risk = expr("observed_churn_rate * active_monthly_charge_exposure")
    rank_window = small_table_window(
        revenue_at_risk.desc(), desc("observed_churn_rate"), "place"
    )
    return segment_stats.select(
        "segment_id",
        row_number().over(rank_window).alias("priority_rank"),
        *segment_stats.drop("place", "segment_id").columns,
        revenue_at_risk.alias("opportunity_index"),
    )


def lifecycle_cohorts(features: DataFrame) -> DataFrame:
    """Aggregate churn by tenure group and contract, and by tenure group and internet type."""
    return group_by_each(
        features,
        ["contract", "internet_type"],
        "string",
        [
            *outcome_aggregates(),
            *named_columns(monthly_charge_exposure=total("monthly_charge")),
        ],
        name="dimension",
        value="segment",
        within=["tenure_group"],
    ).filter("tenure_group IS NOT NULL AND segment IS NOT NULL")


def build_cohort_matrix(features: DataFrame) -> DataFrame:
    """Pivot cohort churn rates for a heat map. A cell without customers is null."""
    cells = {
        name: f"avg(churn_flag) FILTER (WHERE {condition})"
        for name, condition in MATRIX_COLUMNS.items()
    }
    churn_rates = features.groupBy("tenure_group").agg(*named_columns(**cells))
    tenure_groups = create_constant_table(
        features.sparkSession,
        (
            (label, position)
            for position, label in enumerate(TENURE_BANDS.labels, start=1)
        ),
        "tenure_group string, tenure_order int",
    )
    return tenure_groups.join(churn_rates, "tenure_group", "left").orderBy(
        "tenure_order"
    )
