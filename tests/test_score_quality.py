"""Test metrics, threshold selection and calibration, including ties and missing classes."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stayscope.operators import metrics
from stayscope.operators.calibration import Calibration
from stayscope.operators.reshape import create_constant_table
from stayscope.queries import evaluation, inputs
from tests import brute_force
from tests.compare import index_by


def _make_scored_df(spark, pairs):
    return create_constant_table(spark, pairs, "churn_flag int, probability double")


def test_auc_metrics_group_tied_scores(spark):
    pairs = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.1)]
    row = metrics.compute_classification_metrics(_make_scored_df(spark, pairs)).first()
    assert (row.roc_auc, row.pr_auc) == approx((5 / 6, (1 + 2 / 4) / 2))
    assert [row[column] for column in metrics.CONFUSION_COLUMNS] == [2, 2, 0, 1]


def test_single_class_has_null_auc_and_empty_input_has_no_metrics(spark):
    row = metrics.compute_classification_metrics(
        _make_scored_df(spark, [(0, 0.2), (0, 0.7)])
    ).first()
    assert (row.roc_auc, row.pr_auc, row.recall, row.balanced_accuracy) == (
        None,
        None,
        0,
        0.5,
    )
    assert (
        metrics.compute_classification_metrics(_make_scored_df(spark, [])).collect()
        == []
    )


def test_score_equal_to_threshold_is_predicted_positive(spark):
    percents = metrics.THRESHOLD_PERCENTS
    pairs = [(1, percent / 100) for percent in percents]
    pairs += [(0, np.nextafter(percent / 100, 0)) for percent in percents]
    table = index_by(
        metrics.build_threshold_table(_make_scored_df(spark, pairs)),
        "threshold_percent",
    )
    for percent in percents:
        assert table[percent][1:3] == (81 - percent, 80 - percent)


@pytest.mark.parametrize(
    ("pairs", "chosen"),
    [
        ([(1, 0.6)] * 4 + [(1, 0.1), (0, 0.3)], 60),
        ([(1, 0.01), (1, 0.6), (0, 0.3)], 31),
        ([], 5),
    ],
    ids=["highest of equally good", "recall out of reach", "nobody"],
)
def test_threshold_selection(spark, pairs, chosen):
    table = metrics.build_threshold_table(_make_scored_df(spark, pairs)).collect()
    assert len(table) == 76
    assert [row.threshold_percent for row in table if row.selected] == [chosen]


@pytest.mark.parametrize(
    "scores",
    [
        [n / 64 for n in range(1, 24)],
        [0.125] * 9 + [n / 64 for n in range(20, 35)],
        [n / 64 for n in range(1, 8)] + [0.5] * 12 + [0.625] + [0.75] * 4,
    ],
    ids=["distinct", "ties at the bottom", "ties in the middle and at the top"],
)
def test_calibration_bins_are_deciles_with_duplicate_edges_dropped(spark, scores):
    table = index_by(
        Calibration(_make_scored_df(spark, [(0, score) for score in scores])).table,
        "bin_no",
    )
    bin_counts = pd.qcut(scores, 10, duplicates="drop").value_counts()
    assert [table[bin_no].customers for bin_no in sorted(table)] == [
        n for n in bin_counts if n
    ]


def _assert_calibration_line(summary, labels, scores):
    log_odds = np.log(scores / (1 - scores))
    design_matrix = np.column_stack([np.ones(len(scores)), log_odds])
    coefficients = brute_force.fit_logistic_newton(design_matrix, labels, penalty=1e-6)
    assert (summary.calibration_intercept, summary.calibration_slope) == approx(
        coefficients, abs=1e-7
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_calibration_metrics_match_numpy_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scored_df = inputs.load_scored_features(spark, input_dir).select(
        "churn_flag", "probability"
    )
    labels, scores = np.array(scored_df.collect()).T
    scores = scores.clip(1e-6, 1 - 1e-6)
    bins = evaluation.calibration_table(spark, input_dir).collect()
    summary = evaluation.calibration_metrics(spark, input_dir).first()
    assert summary[:5] == approx(
        (
            len(scores),
            np.mean((scores - labels) ** 2),
            -np.mean(np.log(np.where(labels, scores, 1 - scores))),
            sum(row.customers * row.absolute_error for row in bins) / len(scores),
            len(bins),
        )
    )
    _assert_calibration_line(summary, labels, scores)


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 0.3), (0, 0.3), (0, 0.3)],
        [(0, 0.2), (0, 0.4), (1, 0.7)],
        [(1, 1e-6), (0, 1 - 1e-6)],
    ],
    ids=["one score", "separable", "confidently wrong"],
)
def test_calibration_fit_converges_on_degenerate_scores(spark, pairs):
    _assert_calibration_line(
        Calibration(_make_scored_df(spark, pairs)).summary.first(), *np.array(pairs).T
    )


def test_calibration_coefficients_are_null_without_both_classes(spark):
    assert Calibration(_make_scored_df(spark, [(1, 0.5)])).summary.first()[3:] == (
        0.5,
        1,
        None,
        None,
    )
    assert Calibration(_make_scored_df(spark, [])).summary.first() == (
        0,
        None,
        None,
        None,
        0,
        None,
        None,
    )
