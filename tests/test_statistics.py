"""Test hypothesis tests, confidence intervals and the bootstrap against brute force and known values."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pytest import approx

from stayscope.functions.tails import chi_square_tail
from stayscope.operators import associations, bootstrap, comparisons
from stayscope.operators.comparisons import COMPARISONS, Comparison
from stayscope.operators.reshape import create_constant_table
from stayscope.plans.analysis import export_findings
from stayscope.queries import statistics
from stayscope.schema import MEASURES
from tests import brute_force, made_up
from tests.compare import assert_rows, index_by, read_published, read
from tests.made_up import CHURNED_FIELDS, customer


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (3.841458820694124, 1, 0.05),
        (11.344866730144373, 3, 0.01),
        (18.307038053275146, 10, 0.05),
        (124.34211340400407, 100, 0.05),
        (1000, 2, math.exp(-500)),
        (1000, 4, 501 * math.exp(-500)),
        (2000, 2, 0),
        (0, 5, 1),
        (5, 5000, 1),
    ],
)
def test_chi_square_tail_matches_known_values(statistic, degrees, tail):
    assert chi_square_tail(statistic, degrees) == approx(tail, rel=1e-10, abs=0)


def test_chi_square_tail_with_large_degrees_of_freedom():
    degrees, statistic = 4_000_001, 4_005_000
    variance = 2 / (9 * degrees)
    z = ((statistic / degrees) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    assert chi_square_tail(statistic, degrees) == approx(NormalDist().cdf(-z), rel=1e-6)


def _assert_fdr_adjusted(results):
    adjusted = brute_force.benjamini_hochberg([result.p_value for result in results])
    assert [result.adjusted_p_value for result in results] == approx(
        adjusted, rel=1e-12, abs=0
    )
    assert [result.significant_after_fdr for result in results] == [
        p < 0.05 for p in adjusted
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_chi_square_tests_match_dense_contingency_tables(spark, awkward_dir):
    customers = read(awkward_dir, "subscribers")
    results = index_by(
        statistics.categorical_associations(spark, awkward_dir), "feature"
    )
    assert len(results) == 25
    for feature, result in results.items():
        observed = pd.crosstab(
            customers[feature].fillna("?"), brute_force.outcomes(customers)
        ).to_numpy()
        n, levels = observed.sum(), len(observed)
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        deviations = np.maximum(abs(observed - expected) - 0.5 * (levels == 2), 0)
        statistic = (deviations**2 / expected).sum()
        corrected_phi2 = max(statistic / n - (levels - 1) / (n - 1), 0)
        assert (result.levels, result.cells_expected_below_5) == (
            levels,
            (expected < 5).sum(),
        )
        assert result.chi_square == approx(statistic)
        assert result.p_value == approx(
            chi_square_tail(statistic, levels - 1), rel=1e-9, abs=0
        )
        assert result.cramers_v == approx(math.sqrt(corrected_phi2 / (1 - 1 / (n - 1))))
        assert result.minimum_expected_count == approx(expected.min())
    _assert_fdr_adjusted(list(results.values()))


def test_chi_square_applies_continuity_correction_and_handles_degenerate_tables(spark):
    counts = {("a", 1): 12, ("a", 0): 5, ("b", 1): 7, ("b", 0): 16}
    rows = [(*cell, "same") for cell, count in counts.items() for _ in range(count)]
    df = create_constant_table(spark, rows, "two string, churn_flag int, one string")
    results = index_by(associations.chi_square_tests(df, ["two", "one"]), "feature")
    assert results["two"].chi_square == approx(
        40 * (12 * 16 - 5 * 7 - 20) ** 2 / (17 * 23 * 19 * 21)
    )
    assert results["two"].effect_strength == "Moderate"
    assert results["one"][2:6] == (0, 1, 0, "Negligible")
    for degenerate_df in (df.where("churn_flag = 0"), df.limit(1)):
        assert associations.chi_square_tests(degenerate_df, ["two"]).first()[2:5] == (
            0,
            1,
            0,
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_rank_sum_tests_match_brute_force(spark, awkward_dir):
    customers = read(awkward_dir, "subscribers")
    is_churned = customers.churn_label == "Yes"
    results = index_by(statistics.numeric_associations(spark, awkward_dir), "feature")
    assert set(results) == set(MEASURES)
    for measure, result in results.items():
        values = customers[measure].dropna()
        churned = values[is_churned].to_numpy()
        retained = values[~is_churned].to_numpy()
        u = brute_force.mann_whitney_u(churned, retained)
        num_pairs = len(churned) * len(retained)
        n = len(values)
        ties = values.value_counts()
        variance = num_pairs / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
        z = max(abs(u - num_pairs / 2) - 0.5, 0) / math.sqrt(variance)
        medians = np.median(churned), np.median(retained)
        assert result[1:6] == approx(
            (*medians, medians[0] - medians[1], u, 2 * u / num_pairs - 1)
        )
        assert result.p_value == approx(math.erfc(z / math.sqrt(2)), rel=1e-9, abs=0)
        assert result.direction == ("higher" if 2 * u > num_pairs else "lower")
    _assert_fdr_adjusted(list(results.values()))


def test_rank_sum_tests_handle_constant_and_null_values(spark):
    rows = [(1, 5, None, None), (1, 5, None, None), (0, 5, 3, None)]
    df = create_constant_table(
        spark, rows, "churn_flag int, equal int, one_sided int, absent int"
    )
    assert_rows(
        associations.rank_sum_tests(df, ["equal", "one_sided", "absent"]),
        [
            ("equal", 5.0, 5.0, 0.0, 1.0, 0.0, 1.0, "Negligible", "lower", 1.0, False),
            ("one_sided", *[None] * 10),
            ("absent", *[None] * 10),
        ],
    )


def test_rank_correlation_ignores_scale_and_constant_measures(spark):
    df = spark.range(50).selectExpr(
        "id AS customer_id",
        "id % 20 AS a",
        "7 AS flat",
        "-exp(id % 20) AS b",
        "id % 3 AS c",
    )
    assert_rows(
        associations.redundant_pairs(df, ["a", "flat", "b", "c"]),
        [("a", "b", -1.0, 50)],
    )


def test_intervals_match_the_worked_examples_in_newcombe_1998(spark):
    counts_df = create_constant_table(
        spark,
        [(56, 70, 48, 80), (5, 56, 0, 29), (0, 10, 0, 20), (3, 9, 0, 0)],
        "exposed_churned int, exposed_customers int, "
        "reference_churned int, reference_customers int",
    )
    rows = index_by(comparisons.add_effects(counts_df), "exposed_churned")
    bounds = [(rows[k].difference_lower, rows[k].difference_upper) for k in (56, 5, 0)]
    assert np.round(bounds, 4).tolist() == [
        [0.0524, 0.3339],
        [-0.0381, 0.1926],
        [-0.1611, 0.2775],
    ]
    assert rows[56].validated_difference and not rows[5].validated_difference
    assert (
        rows[5].risk_ratio is None
        and rows[5].ratio_lower > 0
        and rows[0].exposed_lower == 0
    )
    assert [rows[3][column] for column in comparisons.EFFECT_COLUMNS] == [None] * 6 + [
        False
    ]


def test_custom_comparisons_require_disjoint_groups(spark, tmp_path):
    features_df = made_up.features(
        spark, [customer(age=70, **CHURNED_FIELDS), customer(age=30)]
    )
    extended_comparisons = COMPARISONS | {"age": Comparison("age > 60", "age <= 60")}
    results = index_by(
        comparisons.compare_groups(features_df, extended_comparisons), "comparison_id"
    )
    assert results["age"].risk_difference == 1
    with pytest.raises(SparkRuntimeException, match="comparison age overlap"):
        export_findings(
            features_df, str(tmp_path), {"age": Comparison("age > 60", "age > 20")}
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("like_a_cluster")
def test_bootstrap_matches_numpy_resampling(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(bootstrap, "VALUES_PER_SLICE", 25)
    customers = read(awkward_dir, "subscribers")
    is_churned = customers.churn_label == "Yes"
    results = index_by(statistics.bootstrap_differences(spark, awkward_dir), "feature")
    rng = np.random.default_rng(7)
    for measure, statistic_name in bootstrap.STATISTICS.items():
        statistic, row = getattr(np, statistic_name), results[measure]
        groups = [
            customers[measure][mask].dropna().to_numpy()
            for mask in (is_churned, ~is_churned)
        ]
        churned_stats, retained_stats = (
            statistic(rng.choice(g, (20_000, len(g))), axis=1) for g in groups
        )
        limits = np.quantile(churned_stats - retained_stats, [0.01, 0.04, 0.96, 0.99])
        assert row.difference == approx(statistic(groups[0]) - statistic(groups[1]))
        assert (
            limits[0] <= row.ci_lower <= limits[1]
            and limits[2] <= row.ci_upper <= limits[3]
        )
        assert row.excludes_zero == (row.ci_lower > 0 or row.ci_upper < 0)
    assert (
        index_by(statistics.bootstrap_differences(spark, awkward_dir), "feature")
        == results
    )


def test_bootstrap_handles_single_value_and_empty_groups(spark):
    rows = [(1, 0, 9, None), (0, 0, 4, 1)]
    df = create_constant_table(spark, rows, "churn_flag int, a int, b int, c int")
    assert_rows(
        bootstrap.bootstrap_intervals(
            df, {"a": "median", "b": "mean", "c": "mean"}, 50
        ),
        [
            ("a", "median", 0.0, 0.0, 0.0, False),
            ("b", "mean", 5.0, 5.0, 5.0, True),
            ("c", "mean", None, None, None, False),
        ],
    )


def test_association_export_result_matches_published_tables(spark, small_dir, tmp_path):
    fields = index_by(
        statistics.association_export(spark, small_dir, str(tmp_path)), "feature"
    )
    assert (
        set(fields) == set(read_published(tmp_path, "field_register").feature)
        and len(fields) == 64
    )
    families = {
        "chi_square": ("categorical_associations", "cramers_v"),
        "mann_whitney": ("numeric_associations", "rank_biserial"),
    }
    for test_name, (table, effect_column) in families.items():
        published = (
            read_published(tmp_path, table)
            .set_index("feature")[effect_column]
            .to_dict()
        )
        assert {
            f: row.effect for f, row in fields.items() if row.test_name == test_name
        } == published
    num_pairs = len(read_published(tmp_path, "redundant_pairs"))
    assert sum(row.redundant_partners for row in fields.values()) == 2 * num_pairs > 0
    assert fields["city"][1:] == ("geography", None, None, None, None, 0)


def test_findings_export_describes_every_result(spark, small_dir, tmp_path):
    findings = index_by(
        statistics.findings_export(spark, small_dir, str(tmp_path)),
        "kind",
        "finding_id",
    )
    churn_rate = brute_force.outcomes(read(small_dir, "subscribers")).mean()
    assert len(findings) == len(read_published(tmp_path, "findings")) == 14
    assert findings["overall", "overall"].estimate == approx(churn_rate)
    assert f"{churn_rate:.1%}" in findings["overall", "overall"].evidence
    for row in read_published(tmp_path, "comparisons").itertuples():
        status = "validated" if row.validated_difference else "inconclusive"
        expected = (
            row.risk_difference,
            row.difference_lower,
            row.difference_upper,
            status,
        )
        assert findings["comparison", row.comparison_id][2:6] == expected
    for row in read_published(tmp_path, "measure_intervals").itertuples():
        assert findings["measure", row.feature][2:5] == (
            row.difference,
            row.ci_lower,
            row.ci_upper,
        )
    assert all(row.evidence and row.interpretation_limit for row in findings.values())
