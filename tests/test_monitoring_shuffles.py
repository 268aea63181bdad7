"""Tests that overlapping groups share one sort of the scores and get correct per-group metrics."""

import math
import random
from unittest.mock import Mock

import pytest

from stayscope.modeling.logistic import LogisticModel
from stayscope.operators import ordering
from stayscope.operators.metrics import (
    compute_cumulative_counts,
    compute_classification_metrics,
)
from stayscope.plans.monitoring import monitor_model
from tests import made_up
from tests.compare import assert_rows, index_by

SCORED_SCHEMA = "gender string, region string, probability double, churn_flag int"
ATTRIBUTES = ["gender", "region"]


def test_monitoring_sorts_each_customer_once_across_groups(
    spark, monkeypatch, tmp_path
):
    dataframe_cls = type(spark.range(0))
    repartition_spy = Mock(wraps=dataframe_cls.repartitionByRange)
    monkeypatch.setattr(
        dataframe_cls, "repartitionByRange", lambda *args: repartition_spy(*args)
    )
    report_df = monitor_model(
        made_up.table(spark, "subscribers", made_up.generate_customers(200)),
        made_up.table(spark, "subscriber_updates", []),
        LogisticModel.from_table(
            made_up.table(spark, "model_terms", made_up.model_terms())
        ),
        str(tmp_path),
    )
    customer_count = index_by(report_df, "attribute", "group_value")[
        "all", "all"
    ].customers
    assert (
        0
        < max(call.args[0].count() for call in repartition_spy.call_args_list)
        <= customer_count
    )


@pytest.mark.parametrize("carries", [0, ordering.MAX_CARRIES])
@pytest.mark.usefixtures("like_a_cluster")
def test_shared_blocks_preserve_ties_nulls_and_duplicates(spark, monkeypatch, carries):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 20)
    monkeypatch.setattr(ordering, "MAX_CARRIES", carries)
    rng = random.Random(0)
    choices = (
        ["F", "M", "", None],
        ["F", "north", None],
        [n / 40 for n in range(40)],
        [0, 0, 1],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(400)]
    edge_cases = [("M", "north", 0.5, 1)] * 200 + [
        ("F", "alone", 0.3, 0),
        ("F", None, None, 1),
    ]
    scored_df = spark.createDataFrame(rows + edge_cases, SCORED_SCHEMA)
    unpivoted_df = scored_df.unpivot(
        ["probability", "churn_flag"], ATTRIBUTES, *ordering.ATTRIBUTE_GROUP
    )
    expected_df = compute_classification_metrics(
        unpivoted_df.filter("group_value IS NOT NULL"), [0.3], ordering.ATTRIBUTE_GROUP
    )
    assert_rows(
        compute_classification_metrics(scored_df, [0.3], ATTRIBUTES, separately=True),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    "scores",
    [[None, math.nan, math.inf, -math.inf, -0.0, 0.0, 0.2, 0.5, 0.5, 1.0], [None]],
)
def test_edge_case_scores_sort_correctly_without_range_shuffle(
    spark, monkeypatch, scores
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4)
    rows = [
        (gender, "north", p, flag)
        for p in scores
        for gender, flag in [("F", 1), (None, 0)]
    ]
    scored_df = spark.createDataFrame(rows * 2, SCORED_SCHEMA)
    unpivoted_df = scored_df.unpivot(
        ["probability", "churn_flag"], ATTRIBUTES, *ordering.ATTRIBUTE_GROUP
    )
    expected_df = compute_cumulative_counts(
        unpivoted_df.filter("group_value IS NOT NULL"), ordering.ATTRIBUTE_GROUP
    )
    fail_on_shuffle = Mock(
        side_effect=AssertionError("the scores were shuffled to find their blocks")
    )
    monkeypatch.setattr(type(scored_df), "repartitionByRange", fail_on_shuffle)
    actual_df = compute_cumulative_counts(
        scored_df, ATTRIBUTES, separately=True
    ).select(*expected_df.columns)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_empty_input_has_no_groups(spark):
    empty_df = spark.createDataFrame([], SCORED_SCHEMA)
    assert (
        compute_classification_metrics(
            empty_df, [0.3], ATTRIBUTES, separately=True
        ).collect()
        == []
    )
