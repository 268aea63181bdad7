"""Join stored churn probabilities to customers."""

from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.sql import literal, named_columns, total

# Production decision threshold: customers at or above it are classified as high risk.
HIGH_RISK_THRESHOLD = 0.32


def get_latest_scores(history: DataFrame) -> DataFrame:
    """Return each customer's latest valid score (the highest on ties) as ``customer_id, probability``.

    Uses an aggregate rather than a window, so skewed ids are partially aggregated before the shuffle.
    """
    latest_probability = (
        "max(struct(scored_at, predicted_churn_probability AS probability)).probability"
    )
    return (
        history.filter(
            "customer_id IS NOT NULL AND predicted_churn_probability BETWEEN 0 AND 1"
        )
        .groupBy("customer_id")
        .agg(*named_columns(probability=latest_probability))
    )


def get_current_scores(scores: DataFrame) -> DataFrame:
    """Return ``customer_id, probability`` from a score history or a single scoring run."""
    if "scored_at" in scores.columns:
        return get_latest_scores(scores)
    return scores.selectExpr(
        "customer_id", "predicted_churn_probability AS probability"
    )


def attach_scores(
    features: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each customer's ``probability``, failing the job if a customer has multiple scores.

    The uniqueness check shares the join's shuffle. Both sides grow with the customer base, and Spark
    underestimates narrow projections of wide tables, so the merge hint prevents broadcasting either.
    """
    require_columns(scores, ["customer_id", "probability"], "attaching scores")
    duplicate_error = (
        "raise_error(concat('customer ', customer_id, ' has more than one score'))"
    )
    unique_scores = (
        scores.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                probability=f"if(count(*) > 1, {duplicate_error}, max(probability))"
            )
        )
    )
    return features.join(unique_scores.hint("merge"), "customer_id", how)


def build_risk_overview(
    features: DataFrame, scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return a one-row summary of churn and the revenue exposure of active high-risk customers."""
    at_risk = f"active_flag = 1 AND probability >= {literal(threshold)}"
    return attach_scores(features, scores, how="left").select(
        *named_columns(
            total_customers="count(*)",
            churned_customers=total("churn_flag"),
            active_customers=total("active_flag"),
            churn_rate="try_divide(churned_customers, total_customers)",
            high_risk_customers=f"count_if({at_risk})",
            high_risk_share="try_divide(high_risk_customers, active_customers)",
            monthly_charge_exposure=total("monthly_charge", at_risk),
            risk_weighted_exposure=total("probability * monthly_charge", at_risk),
            high_risk_cltv=total("cltv", at_risk),
        )
    )
