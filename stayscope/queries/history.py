"""Historical and point-in-time queries over customers, revenue and scores."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.history import (
    label_requests,
    audit_record_freshness,
    compare_requests_to_records,
    summarize_pre_churn_warnings,
)
from stayscope.plans.history import export_history, export_revenue_bridge
from stayscope.queries import inputs
from stayscope.storage import new_scratch_path


def customer_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer history, with validity periods and changed columns."""
    history_df = export_history(
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        output_dir or new_scratch_path(spark, "history"),
    )
    return history_df.select(
        "customer_id",
        "version",
        "update_id",
        "valid_from",
        "valid_to",
        "is_current",
        "contract",
        "monthly_charge",
        "churn_label",
        "changed_columns",
    )


def monthly_revenue_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down each month's change in recurring revenue by cause, exact to the cent."""
    return export_revenue_bridge(
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        output_dir or new_scratch_path(spark, "revenue"),
    )


def point_in_time_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring request to the customer's record as of the submission time."""
    return compare_requests_to_records(
        inputs.requests(spark, data_dir),
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
    )


def request_record_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests made before the effective record arrived, and any change in risk decision."""
    return audit_record_freshness(
        inputs.requests(spark, data_dir),
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
    )


def churn_warning_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize model warnings and their lead time in the 30 days before each reported churn."""
    return summarize_pre_churn_warnings(
        inputs.updates(spark, data_dir),
        inputs.requests(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scoring request with its 30-day churn outcome, accounting for censoring."""
    return label_requests(
        inputs.requests(spark, data_dir),
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
    )
