"""Tests for multidimensional subtotals and comparisons within ad hoc filters."""

import pytest

from stayscope.cli import main
from stayscope.operators.drilldown import (
    aggregate_churn_with_subtotals,
    rollup_groupings,
)
from stayscope.operators.filters import compare_within_filters
from stayscope.queries import inputs, portfolio
from tests import made_up
from tests.compare import assert_rows, read_published
from tests.made_up import CHURNED_FIELDS, customer


def test_distinguishes_null_dimension_values_from_subtotals(spark):
    customer_with_nulls = customer("c", city=None, monthly_charge=None)
    records = [customer("a", **CHURNED_FIELDS), customer("b"), customer_with_nulls]
    features = made_up.features(spark, records)
    dimensions = ["state", "city"]
    assert_rows(
        aggregate_churn_with_subtotals(
            features, dimensions, rollup_groupings(dimensions)
        ),
        [
            (0, "Torrand Coast", "Aston", 2, 1, 1, 0.5, 50.0),
            (0, "Torrand Coast", None, 1, 0, 1, 0.0, 0.0),
            (1, "Torrand Coast", None, 3, 1, 2, 1 / 3, 50.0),
            (3, None, None, 3, 1, 2, 1 / 3, 50.0),
        ],
    )
    grouping_sets_df = aggregate_churn_with_subtotals(
        features, dimensions, [["city"], ["state"], ["city"]]
    )
    assert_rows(
        grouping_sets_df.select("subtotal_level", "customers"), [(1, 3), (2, 1), (2, 2)]
    )
    assert aggregate_churn_with_subtotals(features.limit(0)).collect() == []
    with pytest.raises(ValueError, match="not among the dimensions: gender"):
        aggregate_churn_with_subtotals(features, dimensions, [["gender"]])


def test_cube_scans_once_and_each_level_sums_to_total(spark, awkward_dir):
    cube = portfolio.churn_cube(spark, awkward_dir)
    assert cube._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    totals = cube.groupBy("subtotal_level").sum("customers")
    assert_rows(totals, [(level, 600) for level in range(8)])


def test_select_and_drill_commands_publish_comparison_and_rollup(
    spark, awkward_dir, tmp_path
):
    features = inputs.features(spark, awkward_dir)
    paths = [f"{tmp_path}/features", str(tmp_path)]
    features.write.parquet(paths[0])
    main(["select", *paths, "--where", '{"gender": ["Male"]}'])
    saved_filters = made_up.table(spark, "saved_filters", [(1, "gender", ["Male"])])
    assert_rows(
        compare_within_filters(features, saved_filters).drop("filter_id"),
        read_published(tmp_path, "comparison").itertuples(index=False),
    )
    main(["drill", *paths, "--dimensions", "city", "zip_code", "--hierarchy"])
    assert set(read_published(tmp_path, "subtotals").subtotal_level) == {0, 1, 3}
