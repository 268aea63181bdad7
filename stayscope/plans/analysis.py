"""Descriptive and statistical analysis jobs. Each takes the feature table and an output directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from stayscope.checks import expect
from stayscope.functions.sql import literal, named_columns, total
from stayscope.operators.associations import (
    chi_square_tests,
    rank_sum_tests,
    redundant_pairs,
)
from stayscope.operators.bootstrap import bootstrap_intervals
from stayscope.operators.comparisons import (
    COMPARISONS,
    Comparison,
    compare_groups,
    compute_rate_intervals,
)
from stayscope.operators.features import TENURE_BANDS
from stayscope.operators.findings import build_findings_register
from stayscope.operators.geography import hotspots
from stayscope.operators.governance import field_register
from stayscope.operators.reshape import union_tables
from stayscope.operators.segments import (
    SEGMENTS,
    Segment,
    lifecycle_cohorts,
    rank_segments,
)
from stayscope.sources.outputs import publish
from stayscope.storage import materialize_all


def _reconcile_cohorts(cohorts: DataFrame, features: DataFrame) -> None:
    """Check that each cohort table's total matches the customers with both cohort keys non-null."""
    expected_counts = features.selectExpr(
        "count(tenure_group, contract) AS contract",
        "count(tenure_group, internet_type) AS internet_type",
    ).first()
    expectations = {
        f"{dimension} cohorts hold {count} customers": (
            f"{total('customers', f'dimension = {literal(dimension)}')} = {count}"
        )
        for dimension, count in expected_counts.asDict().items()
    }
    expect(cohorts, "segmentation", expectations)


def export_segmentation(
    features: DataFrame, output_dir: str, segments: Mapping[str, Segment] = SEGMENTS
) -> DataFrame:
    """Write the ranked segments, two cohort tables and two hotspot tables as CSV.

    Returns the union of the counts and rates from all five tables.
    """
    ranked_segments, cohorts, locations = materialize_all(
        features, lambda df: rank_segments(df, segments), lifecycle_cohorts, hotspots
    )
    cohorts = cohorts.orderBy(expr(TENURE_BANDS.order("tenure_group")), "segment")
    locations = locations.orderBy("hotspot_rank")
    cohort_keys = ("tenure_group", "segment")
    location_keys = ("location", "''")
    tables = {
        "segments": (ranked_segments, ("segment_id", "''")),
        "contract_cohorts": (cohorts.filter("dimension = 'contract'"), cohort_keys),
        "internet_cohorts": (
            cohorts.filter("dimension = 'internet_type'"),
            cohort_keys,
        ),
        "city_hotspots": (locations.filter("geography = 'city'"), location_keys),
        "zip_hotspots": (locations.filter("geography = 'zip_code'"), location_keys),
    }
    summary = union_tables(
        table.select(
            *named_columns(
                table_name=literal(name), group_1=first_key, group_2=second_key
            ),
            "customers",
            "churned_customers",
            "active_customers",
            "observed_churn_rate",
        )
        for name, (table, (first_key, second_key)) in tables.items()
    )

    rates_in_range = "every(observed_churn_rate BETWEEN 0 AND 1)"
    ranks_consecutive = (
        f"sort_array(collect_list(priority_rank)) = sequence(1, {len(segments)})"
    )
    expect(summary, "segmentation", {"rates lie within 0..1": rates_in_range})
    expect(
        ranked_segments, "segmentation", {"ranks are consecutive": ranks_consecutive}
    )
    _reconcile_cohorts(cohorts, features)
    publish(output_dir, csv={name: table for name, (table, _) in tables.items()})
    return summary


def export_associations(features: DataFrame, output_dir: str) -> DataFrame:
    """Write the chi-square and rank-sum tests, redundant pairs and governance register as CSV.

    Returns one row per field. Fails fast if a column has no governance status.
    """
    governance = field_register(features)
    register, categorical, numeric, pairs = materialize_all(
        features,
        lambda _: governance,
        chi_square_tests,
        rank_sum_tests,
        redundant_pairs,
    )
    result_cols = (
        "feature",
        "effect_strength",
        "significant_after_fdr",
        "p_value",
        "adjusted_p_value",
    )
    test_results = union_tables(
        [
            categorical.select(
                *named_columns(test_name="'chi_square'", effect="cramers_v"),
                *result_cols,
            ),
            numeric.select(
                *named_columns(test_name="'mann_whitney'", effect="rank_biserial"),
                *result_cols,
            ),
        ]
    )
    expect(
        test_results,
        "the association tests",
        {
            "p-values are probabilities": "every(p_value >= 0 AND adjusted_p_value <= 1)",
            "effects lie within -1..1": "every(abs(effect) <= 1 + 1e-9)",
        },
    )
    categorical = categorical.withColumn(
        "has_sparse_cells", col("cells_expected_below_5") > 0
    )
    publish(
        output_dir,
        csv={
            "categorical_associations": categorical.orderBy(desc("cramers_v")),
            "numeric_associations": numeric.orderBy(F.abs("rank_biserial").desc()),
            "redundant_pairs": pairs.orderBy(F.abs("spearman_correlation").desc()),
            "field_register": register.orderBy("governance_status", "feature"),
        },
    )
    redundant_features = pairs.selectExpr(
        "explode(array(feature_1, feature_2)) AS feature"
    )
    return (
        register.join(test_results, "feature", "left")
        .join(redundant_features.groupBy("feature").count(), "feature", "left")
        .selectExpr(
            "feature",
            "governance_status",
            "test_name",
            "effect",
            "effect_strength",
            "significant_after_fdr",
            "coalesce(`count`, 0) AS redundant_partners",
        )
    )


def export_findings(
    features: DataFrame,
    output_dir: str,
    comparisons: Mapping[str, Comparison] = COMPARISONS,
) -> DataFrame:
    """Write the group comparisons, the bootstrap intervals and the findings register as CSV.

    Returns the register. Fails before writing anything if a comparison's groups overlap.
    """
    rate_intervals, group_comparisons, measure_intervals = materialize_all(
        features,
        lambda df: compute_rate_intervals(df, comparisons={}),
        lambda df: compare_groups(df, comparisons),
        bootstrap_intervals,
    )
    findings = build_findings_register(
        rate_intervals, group_comparisons, measure_intervals
    )
    expect(
        findings,
        "the findings",
        {"intervals run upward": "every(ci_lower <= ci_upper)"},
    )
    publish(
        output_dir,
        csv={
            "comparisons": group_comparisons.orderBy(desc("risk_difference")),
            "measure_intervals": measure_intervals.orderBy("feature"),
            "findings": findings.orderBy(desc("kind"), desc("estimate")),
        },
    )
    return findings
