"""Churn hotspots by city and postal code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from stayscope.functions.sql import named_columns, total, translate
from stayscope.operators.ordering import add_row_numbers
from stayscope.operators.profiles import churn_aggregates
from stayscope.operators.reshape import group_by_each
from stayscope.operators.segments import outcome_aggregates

GEOGRAPHIES = ("city", "zip_code")

# Churn rates for locations with fewer customers than this are mostly noise.
HOTSPOT_MIN_CUSTOMERS = {"city": 50, "zip_code": 20}
MAP_MIN_CUSTOMERS = 25
MAP_HIGHLIGHT_COUNT = 12


def _rank_locations(
    features: DataFrame,
    minimums: Mapping[str, int],
    aggregates: Sequence[Column],
    rank_col: str,
) -> DataFrame:
    if not minimums or not set(minimums) <= set(GEOGRAPHIES):
        raise ValueError(f"choose geographies from {', '.join(GEOGRAPHIES)}")
    locations = group_by_each(
        features,
        list(minimums),
        "string",
        aggregates,
        name="geography",
        value="location",
    ).filter(
        f"location IS NOT NULL AND customers >= {translate('geography', minimums)}"
    )
    order_by = [
        expr("churned_customers / customers").desc(),
        desc("customers"),
        "location",
    ]
    return add_row_numbers(locations, order_by, rank_col, ["geography"])


def hotspots(
    features: DataFrame, minimums: Mapping[str, int] = HOTSPOT_MIN_CUSTOMERS
) -> DataFrame:
    """Rank locations by churn rate per geography, excluding those below its minimum customer count."""
    exposure = named_columns(
        active_monthly_charge_exposure=total("monthly_charge", "active_flag = 1")
    )
    ranked = _rank_locations(
        features, minimums, [*outcome_aggregates(), *exposure], "hotspot_rank"
    )
    return ranked.select(
        "geography",
        "location",
        "hotspot_rank",
        "customers",
        "churned_customers",
        "active_customers",
        "active_monthly_charge_exposure",
        "observed_churn_rate",
    )


def build_map_locations(
    features: DataFrame, minimum_customers: int = MAP_MIN_CUSTOMERS
) -> DataFrame:
    """Return coordinates, size and churn rate for locations with at least ``minimum_customers``.

    The twelve locations with the highest churn rates in each geography are flagged.
    """
    coordinates = named_columns(latitude="avg(latitude)", longitude="avg(longitude)")
    minimums = dict.fromkeys(GEOGRAPHIES, minimum_customers)
    return (
        _rank_locations(
            features, minimums, [*churn_aggregates(), *coordinates], "place"
        )
        .withColumn("top_twelve", col("place") <= MAP_HIGHLIGHT_COUNT)
        .drop("place")
    )
