"""Hypothesis tests and confidence intervals for patterns in the churn profiles."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import associations, comparisons
from stayscope.operators.bootstrap import bootstrap_intervals
from stayscope.plans.analysis import export_associations, export_findings
from stayscope.queries import inputs
from stayscope.storage import new_scratch_path


def contingency_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected churn per level to show which levels drive an association."""
    return associations.build_contingency_table(
        inputs.load_unfilled_features(spark, data_dir)
    )


def categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of 25 categorical fields against churn."""
    return associations.chi_square_tests(inputs.load_unfilled_features(spark, data_dir))


def numeric_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rank-sum tests comparing churned and non-churned customers on 15 measures."""
    return associations.rank_sum_tests(inputs.features(spark, data_dir))


def spearman_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant pairs of measures based on their Spearman correlation."""
    return associations.redundant_pairs(inputs.subscribers(spark, data_dir))


def churn_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates and confidence intervals overall and per group in nine comparisons."""
    return comparisons.compute_rate_intervals(inputs.features(spark, data_dir))


def risk_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk differences and ratios with confidence intervals for nine churn comparisons."""
    results = comparisons.compare_groups(inputs.features(spark, data_dir))
    return results.select("comparison_id", *comparisons.EFFECT_COLUMNS)


def city_risk_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for hotspots by comparing each city with enough customers to all other customers."""
    return comparisons.compare_cities(inputs.features(spark, data_dir))


def bootstrap_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap intervals for charge, tenure, revenue and CLTV differences by churn status."""
    return bootstrap_intervals(inputs.features(spark, data_dir))


def association_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all test results with the governance register and return a summary per field."""
    export_dir = output_dir or new_scratch_path(spark, "associations")
    return export_associations(inputs.features(spark, data_dir), export_dir)


def findings_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the findings with their evidence and limitations."""
    export_dir = output_dir or new_scratch_path(spark, "findings")
    return export_findings(inputs.features(spark, data_dir), export_dir)
