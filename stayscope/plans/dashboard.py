"""Aggregate tables for the dashboard pages."""

from pyspark.sql import DataFrame

from stayscope.checks import require_no_customer_ids
from stayscope.operators.features import TENURE_BANDS
from stayscope.operators.geography import MAP_MIN_CUSTOMERS, build_map_locations
from stayscope.operators.profiles import summarize_churn, departure_reasons
from stayscope.operators.scores import HIGH_RISK_THRESHOLD, build_risk_overview
from stayscope.sources.outputs import publish
from stayscope.storage import materialize_all


def refresh_dashboard(
    features: DataFrame,
    scores: DataFrame,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
    map_min_customers: int = MAP_MIN_CUSTOMERS,
) -> DataFrame:
    """Publish one small table per page and return the overview.

    ``scores`` has one ``probability`` per ``customer_id``. The dashboard has a wide audience, so
    the published tables must not contain customer ids.
    """
    page_builders = {
        "overview": lambda df: build_risk_overview(df, scores, threshold),
        "status": lambda df: summarize_churn(df, "customer_status"),
        "tenure": lambda df: summarize_churn(df, "tenure_group", TENURE_BANDS.labels),
        "reasons": departure_reasons,
        "map": lambda df: build_map_locations(df, map_min_customers),
    }
    tables = dict(
        zip(page_builders, materialize_all(features, *page_builders.values()))
    )
    require_no_customer_ids(tables)
    publish(output_dir, parquet=tables)
    return tables["overview"]
