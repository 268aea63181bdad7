"""Data-quality reports on the stored snapshot."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import quality
from stayscope.operators.features import find_invalid_features
from stayscope.operators.governance import field_register
from stayscope.queries import inputs
from stayscope.sources.tables import read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that contain nulls by descending null count."""
    return quality.count_missing_values(inputs.subscribers(spark, data_dir))


def yes_no_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values in the Yes/No columns."""
    return quality.count_domain_violations(inputs.subscribers(spark, data_dir))


def consistency_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each cross-field consistency rule."""
    return quality.count_consistency_violations(inputs.subscribers(spark, data_dir))


def range_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values and invalid coordinates, and report each column's min and max."""
    return quality.count_range_violations(inputs.subscribers(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose revenue does not reconcile and report the largest discrepancy."""
    return quality.reconcile_revenue(inputs.subscribers(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column."""
    return quality.estimate_column_cardinalities(inputs.subscribers(spark, data_dir))


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose engineered features are missing or out of range."""
    return find_invalid_features(inputs.features(spark, data_dir))


def field_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's model eligibility, null count, distinct count and drift flag."""
    return field_register(inputs.features(spark, data_dir)).drop("reason")


def score_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join cardinality between customers and stored scores."""
    score_history = read_table(spark, data_dir, "risk_scores")
    return quality.audit_score_join(inputs.subscribers(spark, data_dir), score_history)


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping, duplicate or missing assignments in the stored train/test split."""
    split_members = inputs.load_split_members(spark, data_dir)
    return quality.reconcile_split(inputs.subscribers(spark, data_dir), split_members)
