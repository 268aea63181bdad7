"""Jobs for threshold selection, holdout evaluation and batch scoring."""

from pyspark.sql import DataFrame

from stayscope.checks import expect, require_unique_customers
from stayscope.functions.sql import literal, named_columns, total
from stayscope.modeling.candidates import (
    ChurnModel,
    fit_model,
    select_model_inputs,
    checkpoint_for_training,
)
from stayscope.modeling.encoding import NO_FOLD, fit_encodings
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.splits import holdout_customers, add_training_flag
from stayscope.modeling.validation import score_out_of_fold
from stayscope.operators.calibration import Calibration
from stayscope.operators.fairness import (
    AUDITED_ATTRIBUTES,
    audit_groups,
    compute_max_disparities,
)
from stayscope.operators.metrics import (
    MINIMUM_RECALL,
    compute_classification_metrics,
    build_threshold_table,
)
from stayscope.operators.quality import reconcile_split
from stayscope.operators.reshape import add_summary_columns
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.session import run_concurrently
from stayscope.sources.outputs import publish, publish_and_read_first
from stayscope.storage import materialize

_HOLDOUT_METRICS = (
    "roc_auc",
    "pr_auc",
    "precision",
    "recall",
    "f1",
    "f2",
    "flagged_rate",
)


def _build_prediction_columns(threshold: float) -> dict[str, str]:
    is_high_risk = f"probability >= {literal(threshold)}"
    return {"predicted_churn_probability": "probability", "high_risk": is_high_risk}


def score_records(
    model: ChurnModel,
    records: DataFrame,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Score customers with a saved model, without refitting; write and return the ``scores``.

    Fails if a predictor column is missing. For a logistic model, the output includes log-odds.
    """
    log_odds_cols = ["log_odds"] if isinstance(model, LogisticModel) else []
    scores = model.score(records).select(
        "customer_id",
        *log_odds_cols,
        *named_columns(**_build_prediction_columns(threshold)),
    )
    return publish_and_read_first(output_dir, scores=scores)


def _score_and_validate(
    model: ChurnModel, features: DataFrame, threshold: float
) -> DataFrame:
    scores = model.score(features).select(
        "customer_id",
        "customer_status",
        *named_columns(
            actual_churn="churn_flag", **_build_prediction_columns(threshold)
        ),
        "monthly_charge",
        "cltv",
    )
    require_unique_customers(scores, "the score table")
    return scores


def publish_scores(
    model: ChurnModel,
    features: DataFrame,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Write the production ``model`` and ``scores`` for all customers; return the stored scores."""
    scores = _score_and_validate(model, features, threshold)
    model.save(features.sparkSession, f"{output_dir}/model")
    return publish_and_read_first(output_dir, scores=scores)


def _summarize_risk_exposure(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Return a one-row summary of the high-risk customers who have not churned."""
    high_risk_totals = scores.filter(
        "high_risk AND NOT customer_status <=> 'Churned'"
    ).select(
        *named_columns(
            high_risk_customers="count(*)",
            high_risk_monthly_charge=total("monthly_charge"),
            high_risk_cltv=total("cltv"),
        )
    )
    active_totals = features.select(
        *named_columns(active_customers=total("active_flag"))
    )
    return add_summary_columns(active_totals, high_risk_totals).selectExpr(
        "*", "try_divide(high_risk_customers, active_customers) AS high_risk_share"
    )


def evaluate_model(
    features: DataFrame,
    model: ChurnModel,
    split_members: DataFrame,
    output_dir: str,
    minimum_recall: float = MINIMUM_RECALL,
    strict: bool = False,
) -> DataFrame:
    """Evaluate a model fitted on the training set of ``split_members`` and refit it for production.

    The threshold is chosen on out-of-fold training scores, so the holdout remains an unbiased test
    of both model and threshold. The same model type is then refitted on all customers.

    Writes ``split_mismatches`` (which fail the job if ``strict``), ``thresholds``, the holdout's
    scores, calibration and fairness tables, the production ``model``, ``scores`` and the one-row
    ``report``, which is returned. Nothing is written until every check has passed.
    """
    spark = features.sparkSession
    mismatches = materialize(reconcile_split(features, split_members))
    if strict:
        expect(
            mismatches,
            "the stored split",
            {"it places every customer once": "count(*) = 0"},
        )

    # A single shuffle by id is reused for the split join, the folds and the refit.
    all_customers = checkpoint_for_training(
        add_training_flag(select_model_inputs(features), split_members)
    )

    def evaluate_thresholds() -> DataFrame:
        out_of_fold_scores = score_out_of_fold(
            all_customers.filter("trains"), model.name
        )
        return materialize(build_threshold_table(out_of_fold_scores, minimum_recall))

    holdout_predictions = model.score(holdout_customers(features, split_members))
    holdout = materialize(
        holdout_predictions.select(
            "customer_id", "churn_flag", "probability", *AUDITED_ATTRIBUTES
        )
    )
    calibration = Calibration(holdout)
    thresholds, production_model, calibration_metrics = run_concurrently(
        spark,
        evaluate_thresholds,
        lambda: fit_model(
            model.name, all_customers, fit_encodings(all_customers)[NO_FOLD]
        ),
        lambda: materialize(calibration.summary),
    )
    threshold = thresholds.filter("selected").first().threshold_percent / 100
    holdout_metrics, fairness_groups, scores = run_concurrently(
        spark,
        lambda: materialize(compute_classification_metrics(holdout, [threshold])),
        lambda: materialize(audit_groups(holdout, threshold)),
        lambda: materialize(_score_and_validate(production_model, features, threshold)),
    )

    metadata_cols = named_columns(
        model=literal(model.name),
        test_customers="count(*)",
        minimum_recall=literal(minimum_recall),
        selected_threshold=literal(threshold),
    )
    report = materialize(
        add_summary_columns(
            holdout.select(*metadata_cols),
            holdout_metrics.select(
                *named_columns(
                    **{f"holdout_{m}": f"max({m})" for m in _HOLDOUT_METRICS}
                )
            ),
            calibration_metrics.drop("customers"),
            mismatches.select(*named_columns(split_mismatches="count(*)")),
            _summarize_risk_exposure(features, scores),
        )
    )
    metric_cols_sql = ", ".join(f"holdout_{metric}" for metric in _HOLDOUT_METRICS)
    metrics_in_range = (
        f"every(least({metric_cols_sql}) >= 0 AND greatest({metric_cols_sql}) <= 1)"
    )
    expect(report, "the evaluation", {"metrics lie within 0..1": metrics_in_range})
    production_model.save(spark, f"{output_dir}/model")
    publish(
        output_dir,
        parquet={
            "scores": scores,
            "split_mismatches": mismatches,
            "holdout_scores": holdout,
        },
        csv={
            "thresholds": thresholds.orderBy("threshold_percent"),
            "calibration": calibration.table,
            "fairness_groups": fairness_groups.orderBy("attribute", "group_value"),
            "fairness_gaps": compute_max_disparities(fairness_groups),
        },
        json={
            "holdout_metrics": holdout_metrics,
            "calibration_metrics": calibration_metrics,
            "report": report,
        },
    )
    return report
