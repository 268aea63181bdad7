"""Fairness audit of scores across demographic attributes, which are not model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.sql import named_columns
from stayscope.operators.metrics import (
    CONFUSION_COLUMNS,
    compute_classification_metrics,
)
from stayscope.operators.scores import HIGH_RISK_THRESHOLD

AUDITED_ATTRIBUTES = ("gender", "senior_citizen", "age_group")


def audit_groups(
    scored: DataFrame,
    threshold: float = HIGH_RISK_THRESHOLD,
    attributes: Sequence[str] = AUDITED_ATTRIBUTES,
) -> DataFrame:
    """Compute selection and error rates at ``threshold`` for each non-null attribute value."""
    unpivoted = scored.unpivot(
        ["churn_flag", "probability"], list(attributes), "attribute", "group_value"
    ).filter("group_value IS NOT NULL")
    return compute_classification_metrics(
        unpivoted, [threshold], ["attribute", "group_value"]
    ).selectExpr(
        "attribute",
        "group_value",
        "customers",
        *CONFUSION_COLUMNS,
        "actual_churn_rate",
        "flagged_rate AS selection_rate",
        "precision",
        "recall",
        "false_positive_rate",
        "true_negative_rate",
        "balanced_accuracy",
        "roc_auc",
    )


def compute_max_disparities(group_metrics: DataFrame) -> DataFrame:
    """Compute the largest between-group rate gaps for each attribute in ``audit_groups`` output.

    The minimum group size is included because gaps based on small samples are unreliable.
    """
    rates = ("recall", "false_positive_rate", "selection_rate")
    return group_metrics.groupBy("attribute").agg(
        *named_columns(
            group_count="count(*)",
            minimum_group_size="min(customers)",
            **{f"{rate}_gap": f"max({rate}) - min({rate})" for rate in rates},
        )
    )
