"""Tests for feature drift monitoring and recalibration of the deployed model."""

import math

import numpy as np
from pytest import approx

from stayscope.modeling.candidates import load_model
from stayscope.plans.monitoring import monitor_inputs
from stayscope.plans.recalibration import recalibrate_model
from stayscope.queries import feeds, feeds_sql, inputs
from tests import made_up
from tests.brute_force import sigmoid
from tests.compare import assert_matches_sql, assert_rows, index_by, read_published
from tests.made_up import customer, request, update


def test_multi_month_drift_report_matches_sql(abroad, eventful_dir):
    report_df = feeds.predictor_drift_report(abroad, eventful_dir)
    assert_matches_sql(report_df, feeds_sql.PREDICTOR_DRIFT_REPORT, eventful_dir)


def test_drift_report_matches_hand_computed_values(spark, tmp_path):
    customers = [
        customer(str(n), tenure_in_months=n, total_refunds=None) for n in range(10)
    ]
    changes = [
        {"contract": "Five Year"},
        {"contract": "?"},
        {"tenure_in_months": 99},
        {},
    ]
    requests = [
        request(n, customer(offer="No Offer", **change))
        for n, change in enumerate(changes)
    ]
    snapshot_df = made_up.table(spark, "subscribers", customers)
    requests_df = made_up.table(spark, "score_requests", requests * 2)
    report = index_by(
        monitor_inputs(snapshot_df, requests_df, str(tmp_path)), "feature"
    )

    def approx_psi(*bin_shares):
        return approx(sum((r - s) * math.log(r / s) for r, s in bin_shares))

    assert report["offer"][2:] == (4, 0, 0, 0)
    assert report["contract"][2:] == (4, 0, 2, approx_psi((0.5, 1), (0.5, 1e-4)))
    assert report["tenure_in_months"][2:] == (
        4,
        0,
        4,
        approx_psi((1, 0.1), *[(1e-4, 0.1)] * 9),
    )
    assert report["total_refunds"][2:] == (4, 0, 4, approx_psi((1, 1e-4), (1e-4, 1)))
    for table_name, row_count in (("snapshot_bins", 10), ("request_bins", 4)):
        assert (
            read_published(tmp_path, table_name)
            .groupby("feature")
            .records.sum()
            .tolist()
            == [row_count] * 24
        )
    assert (
        monitor_inputs(snapshot_df.limit(0), requests_df, str(tmp_path)).collect() == []
    )


def _log_odds(probabilities):
    clipped = np.clip(probabilities, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def test_recalibration_is_optimal_and_can_be_reloaded(spark, data_dir, tmp_path):
    scores_df = feeds.recalibrate_saved_model(spark, data_dir, str(tmp_path))
    model = inputs.load_saved_model(spark, data_dir)
    calibration = scores_df.first()
    merged_df = feeds.merge_subscriber_updates(spark, data_dir)
    outcomes_df = merged_df.where(
        "merge_action = 'updated' AND churn_label IN ('Yes', 'No')"
    )
    labeled_scores = (
        model.score(inputs.subscribers(spark, data_dir).where("churn_label = 'No'"))
        .join(
            outcomes_df.selectExpr("customer_id", "int(churn_label = 'Yes') AS y"),
            "customer_id",
        )
        .select("probability", "y")
        .toPandas()
    )
    log_odds = _log_odds(labeled_scores.probability)
    residuals = (
        sigmoid(calibration.intercept + calibration.slope * log_odds) - labeled_scores.y
    )
    assert [residuals.sum(), residuals @ log_odds + calibration.slope / 1e6] == approx(
        [0, 0], abs=1e-7
    )
    assert calibration.fitted_customers == len(labeled_scores)

    active_df = merged_df.where("churn_label = 'No'")
    active_scores = (
        model.score(active_df).select("customer_id", "probability").toPandas()
    )
    recalibrated = sigmoid(
        calibration.intercept + calibration.slope * _log_odds(active_scores.probability)
    )
    expected = [
        *zip(
            active_scores.customer_id,
            active_scores.probability,
            recalibrated,
            recalibrated >= 0.32,
        )
    ]
    assert_rows(scores_df.select(scores_df.columns[:4]), expected)
    reloaded_scores_df = load_model(spark, f"{tmp_path}/recalibrated_model").score(
        active_df
    )
    assert_rows(
        reloaded_scores_df.select("customer_id", "probability"),
        [row[::2] for row in expected],
    )

    report = read_published(tmp_path, "report").iloc[0]
    assert report.brier_score_after == approx((residuals**2).mean())
    assert report.log_loss_after < report.log_loss_before
    assert read_published(tmp_path, "threshold").threshold.tolist() == [0.32]


def test_recalibration_is_identity_for_single_class_outcomes(
    spark, eventful_dir, tmp_path
):
    scores = recalibrate_model(
        made_up.table(spark, "subscribers", [customer("a"), customer("b")]),
        made_up.table(spark, "subscriber_updates", [update(1, customer("a"))]),
        inputs.load_saved_model(spark, eventful_dir),
        str(tmp_path),
    ).collect()
    assert [row[4:] for row in scores] == [(0, 1, 1)] * 2
    assert scores[0].recalibrated_probability == approx(scores[0].previous_probability)
