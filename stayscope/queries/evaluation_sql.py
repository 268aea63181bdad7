"""DuckDB SQL equivalents of the score evaluation queries."""

from stayscope.queries.inputs_sql import SCORED, union

_CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND churn_flag = 1) AS true_positives,
    count(*) FILTER (flagged AND churn_flag = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND churn_flag = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND churn_flag = 0) AS true_negatives"""
_PRECISION = "coalesce(avg(churn_flag) FILTER (flagged), 0)"
_RECALL = "avg(flagged::INT) FILTER (churn_flag = 1)"
_FALSE_POSITIVE_RATE = "avg(flagged::INT) FILTER (churn_flag = 0)"
_BALANCED_ACCURACY = f"list_avg([{_RECALL}, 1 - {_FALSE_POSITIVE_RATE}])"
_ROC_AUC = """(avg(mid_rank) FILTER (churn_flag = 1) - (sum(churn_flag) + 1) / 2)
    / nullif(sum(1 - churn_flag), 0)"""
_PR_AUC = "avg(precision_here) FILTER (churn_flag = 1)"


def _ranked(group_expr: str, threshold: float = 0.32) -> str:
    """Build a subquery with each customer's midrank and the precision at their score, per group."""
    return f"""(
    SELECT {group_expr} AS member, churn_flag, p, p >= {threshold} AS flagged,
        (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
        avg(churn_flag) OVER (PARTITION BY member ORDER BY p DESC) AS precision_here
    FROM {SCORED} WHERE member NOT NULL
    WINDOW upward AS (PARTITION BY member ORDER BY p))"""


SCORE_METRICS = union(
    f"""SELECT {threshold}::DOUBLE AS threshold, {_ROC_AUC} AS roc_auc, {_PR_AUC} AS pr_auc,
        avg((p - churn_flag) ^ 2) AS brier_score, avg((flagged::INT = churn_flag)::INT) AS accuracy,
        {_BALANCED_ACCURACY} AS balanced_accuracy, {_PRECISION} AS precision,
        coalesce({_RECALL}, 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, {_CONFUSION_COUNTS}
    FROM {_ranked("'all'", threshold)} GROUP BY member"""
    for threshold in (0.32, 0.5)
)

ROC_PR_CURVE = f"""
SELECT DISTINCT p AS threshold,
    (sum(churn_flag) OVER downward)::BIGINT AS true_positives,
    (sum(1 - churn_flag) OVER downward)::BIGINT AS false_positives,
    true_positives / nullif(sum(churn_flag) OVER (), 0) AS recall,
    false_positives / nullif(sum(1 - churn_flag) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision
FROM {SCORED} WINDOW downward AS (ORDER BY p DESC)
"""

_THRESHOLD_METRICS = union(
    f"""SELECT {percent} AS threshold_percent, {_CONFUSION_COUNTS},
        coalesce(avg(flagged::INT), 0) AS flagged_rate
    FROM (SELECT churn_flag, p >= {percent} / 100 AS flagged FROM scored)"""
    for percent in range(5, 81)
)

THRESHOLD_SELECTION = f"""
WITH scored AS MATERIALIZED {SCORED},
rates AS (
    SELECT *, true_positives / greatest(true_positives + false_positives, 1) AS precision,
        true_positives / greatest(true_positives + false_negatives, 1) AS recall,
        2 * true_positives
            / greatest(2 * true_positives + false_negatives + false_positives, 1) AS f1,
        5 * true_positives
            / greatest(5 * true_positives + 4 * false_negatives + false_positives, 1) AS f2
    FROM ({_THRESHOLD_METRICS}))
SELECT *, threshold_percent = coalesce(
    (SELECT threshold_percent FROM rates WHERE recall >= 0.8
     ORDER BY precision DESC, f1 DESC, threshold_percent DESC LIMIT 1),
    (SELECT threshold_percent FROM rates
     ORDER BY recall DESC, precision DESC, threshold_percent LIMIT 1)) AS selected
FROM rates
"""

CALIBRATION_TABLE = f"""
WITH clipped AS (SELECT churn_flag, least(greatest(p, 1e-6), 1 - 1e-6) AS p FROM {SCORED}),
sorted AS (SELECT list(p ORDER BY p) AS s, count(*) - 1 AS last FROM clipped),
deciles AS (
    SELECT list_distinct([
        s[k * last // 10 + 1]
            + k * last % 10 / 10 * (s[(k * last + 9) // 10 + 1] - s[k * last // 10 + 1])
        FOR k IN range(11)]) AS edges
    FROM sorted)
SELECT row_number() OVER (ORDER BY bin)::INT AS bin_no, count(*) AS customers,
    avg(p) AS mean_probability, avg(churn_flag) AS observed_churn_rate,
    abs(mean_probability - observed_churn_rate) AS absolute_error
FROM (
    SELECT *, greatest(len([edge FOR edge IN edges IF edge < p]), 1) AS bin
    FROM (SELECT *, (SELECT edges FROM deciles) AS edges FROM clipped))
GROUP BY bin
"""

FAIRNESS_GROUPS = union(
    f"""SELECT '{attribute}' AS attribute, member AS group_value, count(*) AS customers,
        {_CONFUSION_COUNTS}, avg(churn_flag) AS actual_churn_rate, avg(flagged::INT) AS selection_rate,
        {_PRECISION} AS precision, coalesce({_RECALL}, 0) AS recall,
        {_FALSE_POSITIVE_RATE} AS false_positive_rate, 1 - false_positive_rate AS true_negative_rate,
        {_BALANCED_ACCURACY} AS balanced_accuracy, {_ROC_AUC} AS roc_auc
    FROM {_ranked(attribute)} GROUP BY member"""
    for attribute in ("gender", "senior_citizen", "age_group")
)

FAIRNESS_GAPS = f"""
SELECT attribute, count(*) AS group_count, min(customers) AS minimum_group_size,
    max(recall) - min(recall) AS recall_gap,
    max(false_positive_rate) - min(false_positive_rate) AS false_positive_rate_gap,
    max(selection_rate) - min(selection_rate) AS selection_rate_gap
FROM ({FAIRNESS_GROUPS}) GROUP BY attribute
"""

APPROX_SCORE_QUALITY = f"""
SELECT member AS city, count(*) AS customers, sum(churn_flag)::BIGINT AS positives,
    {_ROC_AUC} AS roc_auc, {_PR_AUC} AS pr_auc
FROM {_ranked("city")} GROUP BY member HAVING customers >= 50
"""
