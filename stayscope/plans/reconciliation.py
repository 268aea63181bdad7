"""Reconcile record counts and revenue between the delivered files and the clean table."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from stayscope.checks import DataCheckError
from stayscope.functions.sql import named_columns, total
from stayscope.operators.cleaning import flag_conflicting_ids
from stayscope.operators.rules import failure_reasons
from stayscope.schema import SNAPSHOT_COLUMNS
from stayscope.sources.delivery import Delivery
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import materialize

_REPORTED_COLUMNS = ("customer_id", "churn_label", "monthly_charge", "total_revenue")
# Aggregates are weighted by ``n``, the number of identical records that each row represents.
_CONTROL_TOTALS = {
    "churned_records": total("n", "churn_label = 'Yes'"),
    "active_records": total("n", "churn_label = 'No'"),
    "monthly_charge_sum": total("n * monthly_charge"),
    "total_revenue_sum": total("n * total_revenue"),
}
_DISPOSITIONS_SQL = """stack(2,
    if(readable, 'copy', 'unreadable'), lines - int(is_first),
    if(size(reasons) = 0, 'clean', 'quarantined'), bigint(is_first)) AS (fate, n)"""


def summarize_line_dispositions(delivery: Delivery) -> DataFrame:
    """Return line counts per file and disposition, with control totals for parseable lines.

    The disposition (``fate``) is 'file_rejected', 'unreadable', 'copy' (a duplicate of an earlier
    line), 'quarantined' or 'clean'. Records are deduplicated within each file first, so the window
    that finds a record's first occurrence sees at most one row per file.
    """
    dedup_window = Window.partitionBy(*SNAPSHOT_COLUMNS, "readable").orderBy(
        "file_name"
    )
    file_records = materialize(
        delivery.parsed()
        .groupBy(
            "file_name", *SNAPSHOT_COLUMNS, *named_columns(readable="rejection IS NULL")
        )
        .agg(*named_columns(lines="count(*)"))
        .withColumn(
            "is_first", col("readable") & (row_number().over(dedup_window) == 1)
        )
        .withColumn("reasons", failure_reasons())
        .select(
            "file_name", "readable", "lines", "is_first", "reasons", *_REPORTED_COLUMNS
        )
    )
    total_aggs = {
        name: f"if(every(readable), {expr}, NULL)"
        for name, expr in _CONTROL_TOTALS.items()
    }
    rejected = delivery.mismatched_files().selectExpr(
        "file_name", "'file_rejected' AS fate", "data_lines AS records"
    )
    return (
        flag_conflicting_ids(file_records, counted="is_first")
        .selectExpr("*", _DISPOSITIONS_SQL)
        .filter("n > 0")
        .groupBy("file_name", "fate")
        .agg(*named_columns(records="sum(n)", **total_aggs))
        .unionByName(rejected, allowMissingColumns=True)
        .filter("records > 0")
    )


def reconcile_delivery(
    delivery: Delivery, clean_df: DataFrame, output_dir: str
) -> DataFrame:
    """Validate control totals against ``clean_df``, then write and return ``reconciliation``."""
    dispositions = materialize(summarize_line_dispositions(delivery))
    metric_names = ["records", *_CONTROL_TOTALS]
    source_totals = (
        dispositions.filter("fate = 'clean'")
        .selectExpr(*map(total, metric_names))
        .first()
    )
    target_totals = (
        clean_df.withColumn("n", lit(1))
        .selectExpr("count(*)", *_CONTROL_TOTALS.values())
        .first()
    )
    mismatches = [
        f"{name} is {actual} instead of {expected}"
        for name, expected, actual in zip(metric_names, source_totals, target_totals)
        if not math.isclose(expected, actual, rel_tol=1e-11, abs_tol=0.005)
    ]
    if mismatches:
        raise DataCheckError(
            f"the clean table differs from the delivery: {'; '.join(mismatches)}"
        )
    return publish_and_read_first(output_dir, reconciliation=dispositions)
