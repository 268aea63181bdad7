"""Test features, profiles, filters, segments, governance and the jobs that publish them."""

import logging

import numpy as np
import pytest

from stayscope.checks import DataCheckError
from stayscope.operators import profiles, quality
from stayscope.operators.features import TENURE_BANDS, add_features
from stayscope.operators.filters import filter_customers
from stayscope.operators.geography import hotspots
from stayscope.operators.segments import SEGMENTS, Segment, rank_segments
from stayscope.queries import inputs, portfolio, segments
from stayscope.queries.quality import approx_distinct_profile
from stayscope.schema import MEASURES
from tests import made_up
from tests.compare import assert_rows, index_by, read_published, read
from tests.made_up import CHURNED_FIELDS, customer

BAND_EDGES = {
    ("tenure_in_months", "tenure_group"): {
        None: None,
        -1: None,
        0: "1–6 months",
        6: "1–6 months",
        7: "7–12 months",
        48: "25–48 months",
        120: "49–72 months",
    },
    ("monthly_charge", "monthly_charge_band"): {
        34.99: "Under $35",
        35: "$35–$69.99",
        90: "$90+",
    },
    ("cltv", "customer_value_segment"): {
        3468: "Emerging Value",
        3469: "Core Value",
        5380: "High Value",
        5381: "Premium Value",
    },
    ("age", "age_group"): {-1: "19–29", 29: "19–29", 30: "30–44", 70: "70+"},
    ("total_revenue", "avg_revenue_per_tenure_month"): {
        2.5: 0.12,
        7.5: 0.38,
        None: None,
    },
    ("zip_code", "zip_code"): {7: "00007", 123456789: "123456789", None: None},
}


@pytest.mark.parametrize(("source", "feature"), BAND_EDGES)
def test_features_handle_boundary_values(spark, source, feature):
    cases = BAND_EDGES[source, feature]
    features_df = made_up.features(
        spark, [customer(str(v), **{source: v}) for v in cases]
    )
    assert_rows(
        features_df.select("customer_id", feature),
        [(str(v), r) for v, r in cases.items()],
    )


def test_add_features_applies_new_value_cuts_and_requires_input_columns(spark):
    features_df = made_up.features(spark, [customer(cltv=4000)])
    rebinned_df = add_features(features_df, value_cuts=(1000, 2000, 3000))
    assert rebinned_df.columns == features_df.columns
    assert rebinned_df.first().customer_value_segment == "Premium Value"
    with pytest.raises(DataCheckError, match="age, cltv"):
        add_features(features_df.drop("cltv", "age"))


def test_kpis_return_zero_counts_and_null_rates_for_empty_input(spark):
    row = profiles.compute_kpis(made_up.features(spark, [])).first()
    assert tuple(row) == (0,) * 5 + (None,) * 6 + (0, 0, 0, True)


def test_kpis_warn_when_statuses_do_not_reconcile(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        portfolio.portfolio_kpis(spark, awkward_dir)
    assert "do not reconcile" in caplog.text


def test_churn_summary_sorts_by_given_order_or_churn_rate(spark):
    records = [customer(tenure_in_months=months) for months in (None, 20, 8, 8)]
    features_df = made_up.features(
        spark, [*records, customer(tenure_in_months=20, **CHURNED_FIELDS)]
    )
    ordered_rows = profiles.summarize_churn(
        features_df, "tenure_group", TENURE_BANDS.labels
    ).collect()
    assert [(row.tenure_group, row.churn_rate_label) for row in ordered_rows] == [
        ("7–12 months", "0.0%"),
        ("13–24 months", "50.0%"),
        (None, "0.0%"),
    ]
    assert (
        profiles.summarize_churn(features_df, "tenure_group").first() == ordered_rows[1]
    )


def test_ad_hoc_filter_matches_predicate_and_is_pushed_down(spark, small_dir, capsys):
    features_df = inputs.features(spark, small_dir)
    customers = read(small_dir, "subscribers")
    filters = {
        "contract": ["One Year", "Two Year"],
        "gender": ["Male"],
        "age_group": [],
    }
    filtered_df = filter_customers(features_df, filters).select("customer_id")
    expected = customers.query(
        "contract in ['One Year', 'Two Year'] and gender == 'Male'"
    )
    assert_rows(filtered_df, zip(expected.customer_id))
    assert filter_customers(features_df, {}).count() == len(customers)
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(gender,Male)" in plan
    assert (
        "ReadSchema: struct<customer_id:string,gender:string,contract:string>" in plan
    )
    with pytest.raises(DataCheckError, match="region"):
        filter_customers(features_df, {"region": []})


def test_ranking_includes_custom_segments_and_puts_empty_segments_last(spark):
    features_df = made_up.features(
        spark, [customer(), customer(), customer(**CHURNED_FIELDS)]
    )
    custom_segments = {"card": Segment("payment_method = 'Credit Card' OR age > 99")}
    ranked = index_by(
        rank_segments(features_df, SEGMENTS | custom_segments), "priority_rank"
    )
    assert [ranked[rank].segment_id for rank in sorted(ranked)] == ["card", *SEGMENTS]
    assert ranked[1].opportunity_index == pytest.approx(100 / 3)
    assert (ranked[2].customers, ranked[2].observed_churn_rate) == (0, None)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_distinct_counts_are_within_tolerance_and_other_stats_are_exact(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    profile = index_by(approx_distinct_profile(spark, input_dir), "column_name")
    customers = read(input_dir, "subscribers")
    assert set(profile) == set(customers)
    for name, values in customers.items():
        assert profile[name].filled_rows == values.count()
        assert profile[name].approx_distinct == pytest.approx(
            values.nunique(), rel=0.05, abs=1
        )
        assert profile[name].is_constant == (values.nunique(dropna=False) == 1)


def test_distinct_profile_is_not_biased_by_leading_rows(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "if(id = 299999, 1, 0) AS late",
        "nullif(id < 299999, false) AS lost",
        "string(NULL) AS no",
    )
    profile = index_by(quality.estimate_column_cardinalities(df), "column_name")
    assert profile.pop("id").approx_distinct == pytest.approx(300_000, rel=0.05)
    assert sorted(map(tuple, profile.values())) == [
        ("late", 300_000, 2, False),
        ("lost", 299_999, 1, False),
        ("no", 0, 0, True),
    ]


def _assert_within_rank_tolerance(row, values):
    sorted_values = np.sort(values)
    min_rank = np.searchsorted(sorted_values, row.quantile_value) + 1
    max_rank = np.searchsorted(sorted_values, row.quantile_value, side="right")
    target_rank = len(sorted_values) * row.quantile_percent / 100
    tolerance = 0.001 * len(sorted_values) + 1
    assert row.value_count == len(sorted_values)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    customers = read(awkward_dir, "subscribers")
    churned = customers.churn_label == "Yes"
    groups = {
        "churned": customers[churned],
        "not_churned": customers[~churned],
        "all": customers,
    }
    rows = portfolio.approx_measure_quantiles(spark, awkward_dir).collect()
    assert len(rows) == len(MEASURES) * 3 * 5
    for row in rows:
        _assert_within_rank_tolerance(row, groups[row.outcome][row.feature].dropna())


def test_approximate_quantiles_stay_accurate_beyond_sketch_capacity_and_skip_empty_groups(
    spark,
):
    df = spark.range(1_000_000).selectExpr(
        "0 AS churn_flag", "id", "double(NULL) AS unknown"
    )
    result = profiles.compute_approximate_quantiles(df, ["id", "unknown"]).collect()
    assert {(row.feature, row.outcome) for row in result} == {
        ("id", "all"),
        ("id", "not_churned"),
    }
    for row in result:
        _assert_within_rank_tolerance(row, np.arange(1_000_000))


def test_segmentation_export_writes_five_tables_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    segments.segmentation_export(spark, awkward_dir, str(tmp_path))
    combined_df = segments.segmentation_export(spark, awkward_dir, str(tmp_path))
    row_counts = dict(combined_df.groupBy("table_name").count().collect())
    assert len(row_counts) == 5
    assert {
        name: len(read_published(tmp_path, name)) for name in row_counts
    } == row_counts
    assert "opportunity_index" in read_published(tmp_path, "segments")


def test_dashboard_excludes_customer_ids(spark, awkward_dir, tmp_path):
    portfolio.dashboard_refresh(spark, awkward_dir, str(tmp_path))
    for page in ("overview", "status", "tenure", "reasons", "map"):
        table = read_published(tmp_path, page)
        assert len(table) and "customer_id" not in table


def test_dashboard_reports_all_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="subscribers.*risk_scores"):
        portfolio.dashboard_refresh(spark, str(tmp_path))


def test_distinct_profile_is_lazy_and_uses_single_aggregate(spark):
    failing_df = spark.range(9).selectExpr(
        "if(id >= 0, raise_error('read'), 'x') AS label", "id"
    )
    plan = (
        quality.estimate_column_cardinalities(failing_df)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("Aggregate") == 1
