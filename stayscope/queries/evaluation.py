"""Queries that evaluate the performance, calibration and fairness of the stored scores."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.modeling.validation import METRICS
from stayscope.operators import fairness, metrics
from stayscope.operators.calibration import Calibration
from stayscope.operators.metrics import CONFUSION_COLUMNS, DEFAULT_THRESHOLD
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.queries import inputs


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking, probability and classification metrics at operating and default thresholds."""
    thresholds = [HIGH_RISK_THRESHOLD, DEFAULT_THRESHOLD]
    metrics_df = metrics.compute_classification_metrics(
        inputs.load_scored_features(spark, data_dir), thresholds
    )
    return metrics_df.select("threshold", *METRICS, *CONFUSION_COLUMNS)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on the ROC and precision-recall curves."""
    return metrics.compute_curve_points(inputs.load_scored_features(spark, data_dir))


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds from 5% to 80% and flag the one with the best precision at recall >= 80%."""
    return metrics.build_threshold_table(
        inputs.load_scored_features(spark, data_dir)
    ).select(
        "threshold_percent",
        *CONFUSION_COLUMNS,
        "flagged_rate",
        "precision",
        "recall",
        "f1",
        "f2",
        "selected",
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates by score decile."""
    return Calibration(inputs.load_scored_features(spark, data_dir)).table


def calibration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration error, Brier score, log loss, and calibration slope and intercept."""
    return Calibration(inputs.load_scored_features(spark, data_dir)).summary


def fairness_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selection and error rates by gender, senior status and age group."""
    return fairness.audit_groups(inputs.load_scored_features(spark, data_dir))


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute's maximum disparity in recall, false positive rate and selection rate."""
    return fairness.compute_max_disparities(fairness_groups(spark, data_dir))


def approx_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC for each city that meets the minimum group size."""
    return metrics.compute_auc_by_group(
        inputs.load_scored_features(spark, data_dir), "city"
    )
