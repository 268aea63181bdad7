"""Shared loaders for the standard input tables and their derived views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscope.modeling.logistic import LogisticModel
from stayscope.operators.campaign import assign_interventions
from stayscope.operators.features import feature_table
from stayscope.operators.scores import attach_scores, get_latest_scores
from stayscope.sources.tables import read_table


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw subscriber snapshot."""
    return read_table(spark, data_dir, "subscribers")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscriber update feed as a batch DataFrame."""
    return read_table(spark, data_dir, "subscriber_updates")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring request feed as a batch DataFrame."""
    return read_table(spark, data_dir, "score_requests")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for all subscribers."""
    return feature_table(subscribers(spark, data_dir))


def load_unfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table without filling nulls, for steps with their own null handling."""
    return feature_table(subscribers(spark, data_dir), label_blanks=False)


def load_split_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored train/test split assignments."""
    return read_table(spark, data_dir, "split_members")


def load_saved_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Load the deployed logistic regression model."""
    return LogisticModel.from_table(read_table(spark, data_dir, "model_terms"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored churn probability for each customer."""
    return get_latest_scores(read_table(spark, data_dir, "risk_scores"))


def load_scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and ``probability`` of subscribers that have a stored score."""
    return attach_scores(features(spark, data_dir), scores(spark, data_dir))


def campaign(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign interventions to active high-risk customers based on the stored scores."""
    return assign_interventions(
        load_scored_features(spark, data_dir), keep=extra_columns
    )
