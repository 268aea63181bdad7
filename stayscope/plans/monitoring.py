"""Production model monitoring: performance against later churn outcomes, and feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayscope.checks import require_no_customer_ids
from stayscope.functions.sql import literal, named_columns
from stayscope.modeling.candidates import ChurnModel
from stayscope.operators.calibration import Calibration
from stayscope.operators.drift import bin_counts, build_stability_report
from stayscope.operators.fairness import AUDITED_ATTRIBUTES
from stayscope.operators.features import feature_table
from stayscope.operators.metrics import compute_classification_metrics
from stayscope.operators.ordering import ATTRIBUTE_GROUP
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.operators.upserts import get_latest_per_key
from stayscope.schema import UPDATE_ORDER
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import materialize

_GROUP_KEYS = list(ATTRIBUTE_GROUP)


def _build_follow_up_cohort(
    snapshot: DataFrame, updates: DataFrame, model: ChurnModel
) -> DataFrame:
    """Return the snapshot's active customers with their baseline score, outcome and latest score."""
    baseline_scores = model.score(
        feature_table(snapshot, label_blanks=False).filter("active_flag = 1")
    )
    scored_updates = model.score(updates.filter("customer_id IS NOT NULL")).selectExpr(
        "customer_id",
        *UPDATE_ORDER,
        "churn_label AS later_label",
        "probability AS later_score",
    )
    latest_updates = get_latest_per_key(scored_updates, "customer_id", UPDATE_ORDER)
    return baseline_scores.join(
        latest_updates.hint("merge"), "customer_id", "left"
    ).select(
        *AUDITED_ATTRIBUTES,
        "probability",
        *named_columns(
            churn_flag="if(later_label = 'Yes', 1, 0)",
            still_active="update_id IS NULL OR later_label = 'No'",
            probability_now="coalesce(later_score, probability)",
        ),
    )


def monitor_model(
    snapshot: DataFrame,
    updates: DataFrame,
    model: ChurnModel,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Compare the scores of the snapshot's active customers with their latest records.

    Writes and returns ``monitoring``: contact volume, classification metrics and score drift for
    each demographic group and for 'all'. Also writes the ``calibration`` of the scores against the
    later outcomes.
    """
    cohort = materialize(_build_follow_up_cohort(snapshot, updates, model))
    cohort_with_all = cohort.withColumn("all", lit("all"))
    attributes = [*AUDITED_ATTRIBUTES, "all"]
    measure_cols = cohort_with_all.drop(*attributes).columns
    unpivoted = cohort_with_all.unpivot(measure_cols, attributes, *_GROUP_KEYS).filter(
        "group_value IS NOT NULL"
    )
    volume_aggs = {
        "later_churners": "sum(churn_flag)",
        "flagged_before": f"count_if(probability >= {literal(threshold)})",
        "flagged_now": f"count_if(still_active AND probability_now >= {literal(threshold)})",
    }
    drift_aggs = {
        "mean_probability_before": "avg(probability)",
        "mean_probability_now": "avg(probability_now)",
    }
    metric_cols = ("precision", "recall", "roc_auc", "brier_score")
    report = (
        compute_classification_metrics(
            cohort_with_all, [threshold], attributes, separately=True
        )
        .join(
            unpivoted.groupBy(*_GROUP_KEYS).agg(
                *named_columns(**volume_aggs, **drift_aggs)
            ),
            _GROUP_KEYS,
        )
        .select(*_GROUP_KEYS, "customers", *volume_aggs, *metric_cols, *drift_aggs)
    )
    tables = {"monitoring": report, "calibration": Calibration(cohort).table}
    require_no_customer_ids(tables)
    return publish_and_read_first(output_dir, **tables)


def monitor_inputs(
    snapshot: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return each predictor's monthly ``drift`` in the requests relative to the snapshot.

    Also writes the underlying ``snapshot_bins`` and ``request_bins`` counts, which show where a
    predictor's distribution has shifted.
    """
    expected, actual = bin_counts(snapshot, requests)
    drift = build_stability_report(expected, actual)
    return publish_and_read_first(
        output_dir, drift=drift, snapshot_bins=expected, request_bins=actual
    )
