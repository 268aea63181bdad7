"""Churn and active revenue across multiple dimensions, with subtotals for drill-down."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping_id

from stayscope.checks import require_columns
from stayscope.functions.sql import named_columns, total

DRILL_DIMENSIONS = ("contract", "internet_type", "tenure_group")

Groupings = Sequence[Sequence[str]]

_MEASURES = {
    "customers": "count(*)",
    "churned_customers": "sum(churn_flag)",
    "active_customers": "sum(active_flag)",
    "active_monthly_charge": total("monthly_charge", "active_flag = 1"),
}


def cube_groupings(dimensions: Sequence[str]) -> Groupings:
    """Return the CUBE grouping sets: every subset of the dimensions."""
    return [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]


def rollup_groupings(dimensions: Sequence[str]) -> Groupings:
    """Return the ROLLUP grouping sets for a top-down hierarchy, such as state, city and zip code."""
    return [dimensions[:depth] for depth in range(len(dimensions) + 1)]


def aggregate_churn_with_subtotals(
    features: DataFrame,
    dimensions: Sequence[str] = DRILL_DIMENSIONS,
    groupings: Groupings | None = None,
) -> DataFrame:
    """Aggregate churn over the grouping sets in ``groupings``, which default to the full cube.

    A rolled-up dimension is null and sets its bit in ``subtotal_level``, where the last dimension
    is the least significant bit. This distinguishes subtotals from groups with a missing value.

    Customers are scanned once and pre-aggregated at the finest grain; only those rows are expanded.
    """
    require_columns(features, dimensions, "drilling down")
    groupings = sorted(
        {
            tuple(sorted(grouping))
            for grouping in groupings or cube_groupings(dimensions)
        }
    )
    if unknown := set().union(*groupings) - set(dimensions):
        raise ValueError(f"not among the dimensions: {', '.join(sorted(unknown))}")
    preaggregated = features.groupBy(*dimensions).agg(*named_columns(**_MEASURES))
    totals = preaggregated.groupingSets(groupings, *dimensions).agg(
        grouping_id().cast("int").alias("subtotal_level"),
        *named_columns(**{measure: f"sum({measure})" for measure in _MEASURES}),
    )
    return totals.select(
        "subtotal_level",
        *dimensions,
        "customers",
        "churned_customers",
        "active_customers",
        *named_columns(churn_rate="churned_customers / customers"),
        "active_monthly_charge",
    )
