"""Batch and streaming queries over the subscriber update and scoring request feeds.

The streaming queries process all available data and return the resulting table.
Reruns with the same ``output_dir`` are incremental and process only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.lateness import compare_feed_delays
from stayscope.plans.monitoring import monitor_inputs, monitor_model
from stayscope.plans.recalibration import recalibrate_model
from stayscope.plans.refresh import merge_updates
from stayscope.queries import inputs
from stayscope.sources.tables import feed_path
from stayscope.storage import new_scratch_path
from stayscope.streaming.alerts import RiskAlerting
from stayscope.streaming.feeds import MAX_FILES_PER_TRIGGER, read_requests, read_updates
from stayscope.streaming.requests import DailyRiskMonitor, RequestScoring
from stayscope.streaming.sessions import SessionTracking
from stayscope.streaming.updates import Rescoring, UpdateValidation
from stayscope.streaming.windows import SlidingRiskMonitor


def merge_subscriber_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest update and return the stored snapshot."""
    updates_df = inputs.updates(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "customers")
    return merge_updates(inputs.subscribers(spark, data_dir), updates_df, output_path)


def model_monitoring_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model against subsequently reported churn, overall and per group."""
    return monitor_model(
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
        output_dir or new_scratch_path(spark, "monitoring"),
    )


def recalibrate_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate the saved model on newly reported churn and score currently active customers."""
    return recalibrate_model(
        inputs.subscribers(spark, data_dir),
        inputs.updates(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
        output_dir or new_scratch_path(spark, "recalibration"),
    )


def predictor_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each predictor's monthly drift in scoring requests relative to the snapshot."""
    return monitor_inputs(
        inputs.subscribers(spark, data_dir),
        inputs.requests(spark, data_dir),
        output_dir or new_scratch_path(spark, "drift"),
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one score per request, regardless of late or duplicate delivery."""
    output_path = output_dir or new_scratch_path(spark, "requests")
    job = RequestScoring(spark, output_path, inputs.load_saved_model(spark, data_dir))
    job.catch_up(read_requests(spark, feed_path(data_dir, "score_requests")))
    return job.scores().drop("request_date")


def stream_daily_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate predicted risk and counts of incomplete scoring requests by day."""
    output_path = output_dir or new_scratch_path(spark, "daily-risk")
    job = DailyRiskMonitor(spark, output_path, inputs.load_saved_model(spark, data_dir))
    job.catch_up(read_requests(spark, feed_path(data_dir, "score_requests")))
    return job.days()


def stream_rescore_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore updated customers and return the current score for each."""
    output_path = output_dir or new_scratch_path(spark, "rescoring")
    job = Rescoring(spark, output_path, inputs.load_saved_model(spark, data_dir))
    job.catch_up(read_updates(spark, feed_path(data_dir, "subscriber_updates")))
    return job.scores().drop("changed_at")


def stream_validate_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each update and return its acceptance status and any violated rule categories."""
    job = UpdateValidation(spark, output_dir or new_scratch_path(spark, "validation"))
    job.catch_up(read_updates(spark, feed_path(data_dir, "subscriber_updates")))
    return job.verdicts()


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late record count and required state size for each lateness threshold."""
    return compare_feed_delays(
        inputs.requests(spark, data_dir), inputs.updates(spark, data_dir)
    )


def stream_sliding_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate predicted risk over sliding seven-day windows and count late requests."""
    output_path = output_dir or new_scratch_path(spark, "sliding-risk")
    job = SlidingRiskMonitor(
        spark, output_path, inputs.load_saved_model(spark, data_dir)
    )
    job.catch_up(
        read_requests(
            spark, feed_path(data_dir, "score_requests"), MAX_FILES_PER_TRIGGER
        )
    )
    return job.windows()


def stream_request_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's what-if requests and summarize risk changes per session."""
    output_path = output_dir or new_scratch_path(spark, "sessions")
    job = SessionTracking(spark, output_path, inputs.load_saved_model(spark, data_dir))
    job.catch_up(read_requests(spark, feed_path(data_dir, "score_requests")))
    return job.sessions()


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a customer enters or leaves high risk, or stays high risk for 30 days."""
    output_path = output_dir or new_scratch_path(spark, "alerts")
    job = RiskAlerting(spark, output_path, inputs.load_saved_model(spark, data_dir))
    job.start_from(inputs.subscribers(spark, data_dir))
    job.catch_up(
        read_updates(
            spark, feed_path(data_dir, "subscriber_updates"), MAX_FILES_PER_TRIGGER
        )
    )
    return job.alerts()
