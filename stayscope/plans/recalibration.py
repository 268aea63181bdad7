"""Recalibrate the production model on outcomes observed after it scored the snapshot."""

from pyspark.sql import DataFrame

from stayscope.functions.sql import literal, named_columns
from stayscope.modeling.candidates import ChurnModel
from stayscope.modeling.recalibration import RecalibratedModel
from stayscope.operators.calibration import Calibration, clip_probability_sql
from stayscope.operators.reshape import create_constant_table
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.operators.upserts import get_latest_per_key
from stayscope.schema import UPDATE_ORDER
from stayscope.session import run_concurrently
from stayscope.sources.outputs import publish, publish_and_read_first
from stayscope.storage import materialize


def _score_snapshot_and_current(
    snapshot: DataFrame, updates: DataFrame, model: ChurnModel
) -> DataFrame:
    """Return each customer's snapshot score, observed outcome (if any) and current score."""
    snapshot_scores = model.score(snapshot).select(
        "customer_id", "churn_label", "probability"
    )
    update_scores = model.score(updates.filter("customer_id IS NOT NULL")).selectExpr(
        "customer_id",
        *UPDATE_ORDER,
        "churn_label AS later_label",
        "probability AS later_score",
    )
    latest_scores = get_latest_per_key(update_scores, "customer_id", UPDATE_ORDER)
    has_outcome = "churn_label = 'No' AND later_label IN ('Yes', 'No')"
    return snapshot_scores.join(latest_scores, "customer_id", "full").select(
        "customer_id",
        "probability",
        *named_columns(
            churn_flag=f"if({has_outcome}, int(later_label = 'Yes'), NULL)",
            active_now="if(update_id IS NULL, churn_label, later_label) = 'No'",
            probability_now="coalesce(later_score, probability)",
        ),
    )


def _build_loss_aggregates(suffix: str, probability: str) -> dict[str, str]:
    clipped = clip_probability_sql(probability)
    return {
        f"brier_score_{suffix}": f"avg(pow({probability} - churn_flag, 2))",
        f"log_loss_{suffix}": f"-avg(ln(if(churn_flag = 1, {clipped}, 1 - {clipped})))",
    }


def recalibrate_model(
    snapshot: DataFrame,
    updates: DataFrame,
    model: ChurnModel,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Fit the calibration, then write and return ``scores`` for all currently active customers.

    The fit uses customers who were active in the snapshot and whose latest update has a churn
    label. No correction is applied unless both classes are present. Also writes the
    ``recalibrated_model``, which any scoring job can load, a separate ``threshold``, and a
    ``report`` of training losses before and after recalibration. The input model is not modified.
    """
    spark = snapshot.sparkSession
    customers = materialize(_score_snapshot_and_current(snapshot, updates, model))
    labeled = customers.filter("churn_flag IS NOT NULL")
    recalibrated = RecalibratedModel(model, *Calibration(labeled).line or ())
    fit_columns = {
        "intercept": literal(recalibrated.intercept),
        "slope": literal(recalibrated.slope),
        "fitted_customers": f"{labeled.count()}L",
    }
    recalibrated_sql = recalibrated.corrected("probability")
    loss_aggs = _build_loss_aggregates(
        "before", "probability"
    ) | _build_loss_aggregates("after", recalibrated_sql)
    reports = {
        "report": labeled.select(*named_columns(**fit_columns, **loss_aggs)),
        "threshold": create_constant_table(spark, [(threshold,)], "threshold double"),
    }
    scores = customers.filter("active_now").select(
        "customer_id",
        *named_columns(
            previous_probability="probability_now",
            recalibrated_probability=recalibrated.corrected("probability_now"),
            high_risk=f"recalibrated_probability >= {literal(threshold)}",
            **fit_columns,
        ),
    )
    published, *_ = run_concurrently(
        spark,
        lambda: publish_and_read_first(output_dir, scores=scores),
        lambda: recalibrated.save(spark, f"{output_dir}/recalibrated_model"),
        lambda: publish(output_dir, json=reports),
    )
    return published
