"""Feature drift between scoring requests and the customer snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from stayscope.checks import require_columns
from stayscope.functions.sql import literal, named_columns, total
from stayscope.functions.times import month_of
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import add_running_totals
from stayscope.operators.reshape import group_by_each, add_summary_columns
from stayscope.schema import (
    BLANK_LABELS,
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)
from stayscope.session import run_concurrently
from stayscope.storage import materialize

QUANTILE_BINS = 10
# Lower bound on a bin's share of records, which keeps its logarithm finite.
MIN_BIN_SHARE = 1e-4

# ``kind`` is 'quantile', 'label', 'unseen' or 'null'; ``bin`` is the bin index, the label or empty.
_BIN_KEYS = ["feature", "kind", "bin"]


def _counts(records: DataFrame, group_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return value counts for the numeric predictors and for the categorical predictors."""
    filled = records.fillna(
        {c: label for c, label in BLANK_LABELS.items() if c in PREDICTORS}
    )
    count = named_columns(n="count(*)")
    return (
        group_by_each(filled, NUMERIC_PREDICTORS, "double", count, within=group_by),
        group_by_each(filled, CATEGORICAL_PREDICTORS, "string", count, within=group_by),
    )


def _compute_bin_edges(numeric_counts: DataFrame, num_bins: int) -> DataFrame:
    """Compute the range and upper bin edges of each numeric predictor with non-null values."""
    edge_exprs = (
        f"min(if({num_bins} * running_n >= {k} * total_n, value, NULL))"
        for k in range(1, num_bins)
    )
    return (
        add_running_totals(
            numeric_counts.filter("value IS NOT NULL"), ["value"], ["n"], ["feature"]
        )
        .groupBy("feature")
        .agg(
            *named_columns(
                lowest="min(value)",
                highest="max(value)",
                edges=f"array({', '.join(edge_exprs)})",
            )
        )
    )


def _count_by_bin(
    numeric_counts: DataFrame,
    category_counts: DataFrame,
    edges: DataFrame,
    group_by: Sequence[str],
) -> DataFrame:
    """Count ``records`` and ``unseen`` values per bin. ``category_counts`` needs a ``known`` flag."""
    numeric_bins = numeric_counts.join(broadcast(edges), "feature", "left").selectExpr(
        *group_by,
        "feature",
        "if(value IS NULL, 'null', 'quantile') AS kind",
        "nvl2(value, string(nvl(array_size(filter(edges, edge -> edge < value)), 0)), '') AS bin",
        "(value BETWEEN lowest AND highest) IS TRUE AS known",
        "n",
    )
    category_bins = category_counts.selectExpr(
        *group_by,
        "feature",
        "if(value IS NULL, 'null', if(known, 'label', 'unseen')) AS kind",
        "if(known, nvl(value, ''), '') AS bin",
        "known IS TRUE AS known",
        "n",
    )
    grouped = numeric_bins.unionByName(category_bins).groupBy(*group_by, *_BIN_KEYS)
    return grouped.agg(
        *named_columns(
            records="sum(n)", unseen=total("n", "kind <> 'null' AND NOT known")
        )
    )


def bin_counts(
    snapshot: DataFrame, requests: DataFrame, num_bins: int = QUANTILE_BINS
) -> tuple[DataFrame, DataFrame]:
    """Count ``records`` per non-empty bin for the snapshot and for each month's distinct requests.

    Numeric predictors are binned at the snapshot's exact quantiles. Each category in the snapshot
    gets its own bin, and unseen categories share one. Each predictor has a separate bin for nulls.
    """
    if num_bins < 2:
        raise ValueError("at least two bins are needed")
    require_columns(snapshot, PREDICTORS, "measuring drift")
    require_columns(
        requests, ["request_id", "submitted_at", *PREDICTORS], "measuring drift"
    )
    spark = snapshot.sparkSession
    monthly_requests = requests.select(
        "request_id", *named_columns(month_start=month_of("submitted_at")), *PREDICTORS
    )
    numeric_counts, category_counts, distinct_requests = run_concurrently(
        spark,
        lambda: materialize(_counts(snapshot, [])[0]),
        lambda: materialize(_counts(snapshot, [])[1].withColumn("known", lit(True))),
        lambda: materialize(monthly_requests.distinct().drop("request_id")),
    )
    edges = materialize(_compute_bin_edges(numeric_counts, num_bins))
    request_numeric, request_categories = _counts(distinct_requests, ["month_start"])
    request_categories = request_categories.join(
        category_counts.drop("n"), ["feature", "value"], "left"
    )
    return tuple(
        run_concurrently(
            spark,
            lambda: materialize(
                _count_by_bin(numeric_counts, category_counts, edges, []).drop("unseen")
            ),
            lambda: materialize(
                _count_by_bin(
                    request_numeric, request_categories, edges, ["month_start"]
                )
            ),
        )
    )


def _psi_term_sql(actual: str, expected: str) -> str:
    actual_share, expected_share = (
        f"greatest({share}, {literal(MIN_BIN_SHARE)})" for share in (actual, expected)
    )
    return (
        f"({actual_share} - {expected_share}) * ln({actual_share} / {expected_share})"
    )


def build_stability_report(
    snapshot_bins: DataFrame, request_bins: DataFrame
) -> DataFrame:
    """Report the population stability index (PSI) and null and unseen counts per month and predictor.

    By convention, a PSI below 0.1 is stable and one above 0.25 is a major shift. The calculation
    starts from the PSI of an empty month and adds a correction for each non-empty bin, which avoids
    a cross join between months and the snapshot's categories.
    """
    snapshot_size = snapshot_bins.select(
        *named_columns(size=f"sum(records) DIV {len(PREDICTORS)}")
    )
    expected = add_summary_columns(snapshot_bins, snapshot_size).selectExpr(
        *_BIN_KEYS, "records / size AS expected"
    )
    empty_bin_term = _psi_term_sql("0D", "expected")
    empty_month_psi = expected.groupBy("feature").agg(
        *named_columns(ceiling=f"sum({empty_bin_term})")
    )
    monthly_totals = request_bins.groupBy("month_start").agg(
        *named_columns(requests=f"sum(records) DIV {len(PREDICTORS)}", bins="count(*)")
    )
    return (
        join_lookup(request_bins, materialize(monthly_totals), ["month_start"], "bins")
        .join(expected, _BIN_KEYS, "left")
        .groupBy("month_start", "feature", "requests")
        .agg(
            *named_columns(
                null_requests=total("records", "kind = 'null'"),
                unseen_requests="sum(unseen)",
                correction=f"sum({_psi_term_sql('records / requests', 'expected')} - {empty_bin_term})",
            )
        )
        .join(broadcast(empty_month_psi), "feature")
        .selectExpr(
            "month_start",
            "feature",
            "requests",
            "null_requests",
            "unseen_requests",
            "greatest(ceiling + correction, 0D) AS stability_index",
        )
    )
