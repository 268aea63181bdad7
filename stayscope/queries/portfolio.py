"""Queries for portfolio features, KPIs, churn profiles and the dashboard built on them."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import filters, profiles
from stayscope.operators.drilldown import aggregate_churn_with_subtotals
from stayscope.operators.features import TENURE_BANDS
from stayscope.plans.dashboard import refresh_dashboard
from stayscope.queries import inputs
from stayscope.sources.tables import read_table, require_inputs, table_path
from stayscope.storage import materialize, new_scratch_path

UNSUPPORTED_FIBER = {
    "contract": ["Month-to-Month"],
    "internet_type": ["Fiber Optic"],
    "premium_tech_support": ["No"],
    "gender": [],
}

log = logging.getLogger(__name__)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscribers with the 52 cleaned columns and 12 engineered features."""
    return inputs.features(spark, data_dir)


def customer_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's tenure, age, charge, value, referral and contract-risk bands."""
    return inputs.features(spark, data_dir).select(
        "customer_id",
        "tenure_group",
        "age_group",
        "monthly_charge_band",
        "customer_value_segment",
        "referral_group",
        "contract_risk_group",
    )


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's service counts, risk points, monthly revenue and engagement."""
    return inputs.features(spark, data_dir).select(
        "customer_id",
        "service_count",
        "protection_support_service_count",
        "descriptive_risk_points",
        "descriptive_risk_segment",
        "avg_revenue_per_tenure_month",
        "customer_engagement_profile",
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 portfolio KPIs and log whether statuses and churn labels reconcile."""
    kpis_df = materialize(profiles.compute_kpis(inputs.features(spark, data_dir)))
    row = kpis_df.first()
    log.log(
        logging.INFO if row.statuses_reconcile else logging.WARNING,
        "%d customers stayed or joined and %d did not churn: the statuses %s",
        row.stayed_customers + row.joined_customers,
        row.not_churned_customers,
        "reconcile" if row.statuses_reconcile else "do not reconcile",
    )
    return kpis_df.drop("statuses_reconcile")


def churn_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and churn for each value of 22 dimensions."""
    return profiles.summarize_churn_by_dimensions(inputs.features(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize churn by tenure band, ordered and labelled for charting."""
    features_df = inputs.features(spark, data_dir)
    return profiles.summarize_churn(features_df, "tenure_group", TENURE_BANDS.labels)


def churn_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn reason's share of total churn."""
    return profiles.departure_reasons(inputs.features(spark, data_dir))


def commercial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean charges, tenure, revenue and value for churned and non-churned customers."""
    return profiles.compute_commercial_means(inputs.features(spark, data_dir))


def charge_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of monthly charges for each churn outcome."""
    return profiles.compute_five_number_summary(
        inputs.features(spark, data_dir), "monthly_charge"
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure, per churn outcome and overall."""
    return profiles.compute_approximate_quantiles(inputs.features(spark, data_dir))


def predictor_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical value of each predictor, used to prefill scoring requests."""
    return profiles.compute_typical_predictors(inputs.features(spark, data_dir))


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved dashboard filter."""
    conditions_df = read_table(spark, data_dir, "saved_filters")
    return filters.compute_filter_kpis(inputs.features(spark, data_dir), conditions_df)


def filtered_churn_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn across six dimensions within each saved dashboard filter."""
    conditions_df = read_table(spark, data_dir, "saved_filters")
    return filters.compare_within_filters(
        inputs.features(spark, data_dir), conditions_df
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's tables and return the executive overview."""
    require_inputs(
        spark, table_path(data_dir, "subscribers"), table_path(data_dir, "risk_scores")
    )
    return refresh_dashboard(
        inputs.features(spark, data_dir),
        inputs.scores(spark, data_dir),
        output_dir or new_scratch_path(spark, "dashboard"),
    )


def adhoc_customer_selection(
    spark: SparkSession,
    data_dir: str,
    choices: Mapping[str, Sequence] = UNSUPPORTED_FIBER,
) -> DataFrame:
    """Filter customers on arbitrary feature columns and return them with the selection's KPIs."""
    return filters.filter_customers_with_kpis(inputs.features(spark, data_dir), choices)


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and active revenue over a cube of contract, internet type and tenure."""
    return aggregate_churn_with_subtotals(inputs.features(spark, data_dir))
