"""Ranking and classification metrics for churn predictions.

Inputs have a 0/1 ``churn_flag`` and a ``probability``. All metrics are exact and use counts per
distinct probability, so ties are aggregated before the shuffle and form a single curve point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, row_number, when, zeroifnull

from stayscope.functions.sql import literal, named_columns, ratio_or_zero, record, total
from stayscope.operators.ordering import (
    ATTRIBUTE_GROUP,
    add_running_totals,
    add_running_totals_by_attribute,
    small_table_window,
)

DEFAULT_THRESHOLD = 0.5
THRESHOLD_PERCENTS = range(5, 81)
MINIMUM_RECALL = 0.8

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)

_TP, _FP, _FN, _TN = CONFUSION_COLUMNS
_TOTAL_COUNT = " + ".join(CONFUSION_COLUMNS)
_SENSITIVITY = f"try_divide({_TP}, {_TP} + {_FN})"
_SPECIFICITY = f"try_divide({_TN}, {_TN} + {_FP})"

# Rates derived from the four confusion matrix counts.
RATE_METRICS = {
    "actual_churn_rate": ratio_or_zero(f"{_TP} + {_FN}", _TOTAL_COUNT),
    "flagged_rate": ratio_or_zero(f"{_TP} + {_FP}", _TOTAL_COUNT),
    "accuracy": ratio_or_zero(f"{_TP} + {_TN}", _TOTAL_COUNT),
    "balanced_accuracy": (
        f"coalesce(({_SENSITIVITY} + {_SPECIFICITY}) / 2, {_SENSITIVITY}, {_SPECIFICITY})"
    ),
    "precision": ratio_or_zero(_TP, f"{_TP} + {_FP}"),
    "recall": ratio_or_zero(_TP, f"{_TP} + {_FN}"),
    "f1": ratio_or_zero(f"2 * {_TP}", f"2 * {_TP} + {_FN} + {_FP}"),
    "f2": ratio_or_zero(f"5 * {_TP}", f"5 * {_TP} + 4 * {_FN} + {_FP}"),
    "false_positive_rate": f"try_divide({_FP}, {_TN} + {_FP})",
    "true_negative_rate": _SPECIFICITY,
}

CLASS_COUNTS = {
    "positives": "count_if(churn_flag = 1)",
    "negatives": "count_if(churn_flag = 0)",
}

# Aggregates over ``compute_cumulative_counts``. PR AUC is computed as average precision (a step
# sum); the interpolated area from Spark ML's evaluator is more optimistic.
AUC_METRICS = {
    "roc_auc": (
        "try_divide(sum(negatives * (running_positives - positives / 2)),"
        " double(sum(positives)) * sum(negatives))"
    ),
    "pr_auc": (
        "try_divide(sum(positives * (running_positives / (running_positives + running_negatives))),"
        " sum(positives))"
    ),
}
BRIER_SCORE = (
    "sum(positives * pow(1 - probability, 2) + negatives * pow(probability, 2))"
    " / sum(positives + negatives)"
)


def compute_cumulative_counts(
    scored: DataFrame, group_by: Sequence[str] = (), separately: bool = False
) -> DataFrame:
    """Count positives and negatives per probability, with running totals in descending order."""
    counts = scored.groupBy(*group_by, "probability").agg(
        *named_columns(**CLASS_COUNTS)
    )
    if separately:
        return add_running_totals_by_attribute(
            counts, "probability", list(CLASS_COUNTS), group_by
        )
    return add_running_totals(
        counts, [desc("probability")], list(CLASS_COUNTS), group_by
    )


def compute_curve_points(scored: DataFrame) -> DataFrame:
    """Return the ROC and precision-recall curve points, one per distinct probability."""
    return compute_cumulative_counts(scored).select(
        *named_columns(
            threshold="probability",
            true_positives="running_positives",
            false_positives="running_negatives",
            recall="try_divide(running_positives, total_positives)",
            false_positive_rate="try_divide(running_negatives, total_negatives)",
            precision="running_positives / (running_positives + running_negatives)",
        )
    )


def compute_classification_metrics(
    scored: DataFrame,
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD,),
    group_by: Sequence[str] = (),
    separately: bool = False,
) -> DataFrame:
    """Compute AUCs, Brier score, confusion counts and ``RATE_METRICS`` per group and threshold.

    A probability at or above the threshold is a positive prediction. With ``separately``, each
    non-null value of each ``group_by`` column is a group, keyed by ``attribute, group_value``.
    """

    def build_confusion_matrix_sql(threshold: float) -> str:
        is_flagged = f"probability >= {literal(threshold)}"
        return record(
            {
                "threshold": literal(float(threshold)),
                _TP: total("positives", is_flagged),
                _FP: total("negatives", is_flagged),
                _FN: total("positives", f"NOT {is_flagged}"),
                _TN: total("negatives", f"NOT {is_flagged}"),
            }
        )

    overall_metrics = {
        "customers": "sum(positives + negatives)",
        **AUC_METRICS,
        "brier_score": BRIER_SCORE,
    }
    group_columns = ATTRIBUTE_GROUP if separately else group_by
    return (
        compute_cumulative_counts(scored, group_by, separately)
        .groupBy(*group_columns)
        .agg(
            *named_columns(
                **overall_metrics,
                confusions=f"array({', '.join(map(build_confusion_matrix_sql, thresholds))})",
            )
        )
        .filter("customers > 0")
        .select(*group_columns, *overall_metrics, inline("confusions"))
        .select("*", *named_columns(**RATE_METRICS))
    )


def compute_auc_by_group(
    scored: DataFrame, column: str, minimum_customers: int = 50
) -> DataFrame:
    """Compute ROC and PR AUC per non-null ``column`` value with at least ``minimum_customers``."""
    return (
        compute_cumulative_counts(scored.filter(col(column).isNotNull()), [column])
        .groupBy(column)
        .agg(
            *named_columns(
                customers="sum(positives + negatives)",
                positives="sum(positives)",
                **AUC_METRICS,
            )
        )
        .filter(col("customers") >= minimum_customers)
    )


def choose_threshold(
    threshold_metrics: DataFrame, minimum_recall: float = MINIMUM_RECALL
) -> DataFrame:
    """Mark the highest-precision threshold that meets ``minimum_recall`` as ``selected``.

    If none qualifies, fall back to the threshold with the highest recall.
    """
    meets_recall = col("recall") >= minimum_recall
    ranking_window = small_table_window(
        meets_recall.desc(),
        when(meets_recall, col("precision")).otherwise(col("recall")).desc(),
        when(meets_recall, col("f1")).otherwise(col("precision")).desc(),
        (when(meets_recall, 1).otherwise(-1) * col("threshold_percent")).desc(),
    )
    return threshold_metrics.withColumn(
        "selected", row_number().over(ranking_window) == 1
    )


def build_threshold_table(
    scored: DataFrame, minimum_recall: float = MINIMUM_RECALL
) -> DataFrame:
    """Compute confusion counts and ``RATE_METRICS`` at ``THRESHOLD_PERCENTS`` and mark the best.

    A single scan buckets probabilities by whole percent, rounded down, leaving at most 101 rows.
    """
    # 0.29 * 100 is just below 29 in floating point, so round and compare with the threshold itself.
    rounded_percent = "rint(probability * 100)"
    floor_percent = (
        f"int({rounded_percent}) - if(probability < {rounded_percent} / 100, 1, 0)"
    )
    min_percent = THRESHOLD_PERCENTS[0]
    max_percent = THRESHOLD_PERCENTS[-1]
    grid = scored.sparkSession.range(min_percent, max_percent + 1, numPartitions=1)
    threshold_window = small_table_window("threshold_percent")
    flagged_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    unflagged_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_counts = {
        _TP: F.sum("positives").over(flagged_window),
        _FP: F.sum("negatives").over(flagged_window),
        _FN: F.sum("positives").over(unflagged_window),
        _TN: F.sum("negatives").over(unflagged_window),
    }
    threshold_metrics = (
        scored.selectExpr(f"{floor_percent} AS threshold_percent", "churn_flag")
        .unionByName(
            grid.selectExpr("int(id) AS threshold_percent"), allowMissingColumns=True
        )
        .groupBy("threshold_percent")
        .agg(*named_columns(**CLASS_COUNTS))
        .select(
            "threshold_percent",
            *(zeroifnull(expr).alias(name) for name, expr in confusion_counts.items()),
        )
        .filter(col("threshold_percent").between(min_percent, max_percent))
        .select("*", *named_columns(**RATE_METRICS))
    )
    return choose_threshold(threshold_metrics, minimum_recall)
