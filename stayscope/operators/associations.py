"""Hypothesis tests of features against churn, and rank correlation between measures.

All statistics start from value counts, so equal values are pre-aggregated before any shuffle,
regardless of skew. Only the final statistics, one row per feature, move to a single partition.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, cume_dist, desc, expr, lit

from stayscope.functions.bands import Bands
from stayscope.functions.sql import literal, named_columns
from stayscope.functions.tails import chi_square_p_value
from stayscope.operators.joins import BYTES_PER_FIELD, join_lookup
from stayscope.operators.ordering import add_running_totals, small_table_window
from stayscope.operators.quantiles import quantile_sql, value_counts
from stayscope.operators.reshape import (
    create_constant_table,
    group_by_each,
    cross_join_settings,
    add_summary_columns,
)
from stayscope.schema import MEASURES, YES_NO_COLUMNS
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

CATEGORICAL_FIELDS = (
    *(column for column in YES_NO_COLUMNS if column != "churn_label"),
    "gender",
    "offer",
    "internet_type",
    "contract",
    "payment_method",
    "customer_status",
    "churn_category",
    "churn_reason",
)
FALSE_DISCOVERY_RATE = 0.05
REDUNDANT_CORRELATION = 0.70


def _effect_size_label_sql(effect_size: str) -> str:
    labels = ("Negligible", "Small", "Moderate", "Strong")
    return Bands(
        f"abs({effect_size})", (0.1, 0.3, 0.5), labels, upper_inclusive=False
    ).label()


def add_adjusted_p_values(
    test_results: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values to one family of tests, one row per test."""
    descending_window = small_table_window(desc("p_value"))
    rank_fraction = cume_dist().over(small_table_window("p_value"))
    return (
        test_results.withColumn("scaled", col("p_value") / rank_fraction)
        .withColumn("adjusted_p_value", F.min("scaled").over(descending_window))
        .withColumn("significant_after_fdr", col("adjusted_p_value") < fdr)
        .drop("scaled")
    )


def build_contingency_table(
    features: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Return observed counts and expected counts under independence for each field and level."""
    count_exprs = named_columns(
        customers="count(*)", churned_customers="sum(churn_flag)"
    )
    level_counts = group_by_each(features, fields, "string", count_exprs, value="level")
    totals = features.select(
        *named_columns(n="count(*)", churned="double(sum(churn_flag))")
    )
    return add_summary_columns(level_counts, totals).select(
        *level_counts.columns,
        *named_columns(
            expected_churned="customers * churned / n",
            expected_not_churned="customers * (n - churned) / n",
        ),
    )


def chi_square_tests(
    features: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Test each categorical field for independence from churn.

    Two-level fields use Yates's continuity correction. The effect size is Cramer's V with
    Bergsma's bias correction, which avoids inflated values for high-cardinality fields.
    """
    deviation = "abs(churned_customers - expected_churned)"
    weight = "(try_divide(1, expected_churned) + try_divide(1, expected_not_churned))"
    statistics = (
        build_contingency_table(features, fields)
        .groupBy("feature")
        .agg(
            *named_columns(
                n="sum(customers)",
                levels="count(*)",
                pearson=f"sum(pow({deviation}, 2) * {weight})",
                yates=f"sum(pow(greatest({deviation} - 0.5D, 0), 2) * {weight})",
                minimum_expected_count="min(least(expected_churned, expected_not_churned))",
                cells_expected_below_5=(
                    "count_if(expected_churned < 5) + count_if(expected_not_churned < 5)"
                ),
            )
        )
        .withColumn("chi_square", expr("coalesce(if(levels = 2, yates, pearson), 0D)"))
    )
    phi_squared = "greatest(chi_square / n - try_divide(levels - 1, n - 1), 0)"
    min_dof = "least(1 - try_divide(1, n - 1), levels - 1 - try_divide(pow(levels - 1, 2), n - 1))"
    test_results = statistics.select(
        "feature",
        "levels",
        "chi_square",
        chi_square_p_value(col("chi_square"), expr("levels - 1")).alias("p_value"),
        *named_columns(
            cramers_v=f"if({min_dof} > 0, sqrt(try_divide({phi_squared}, {min_dof})), 0D)",
            effect_strength=_effect_size_label_sql("cramers_v"),
        ),
        "minimum_expected_count",
        "cells_expected_below_5",
    )
    return add_adjusted_p_values(test_results)


def rank_sum_tests(
    features: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compare each measure between churned and non-churned customers with the Mann-Whitney U test.

    The p-value is two-sided, from the normal approximation with tie and continuity corrections.
    A measure with no non-null values in one of the groups gets null results.
    """
    counts = group_by_each(
        features,
        measures,
        "double",
        named_columns(
            churned="count_if(churn_flag = 1)", others="count_if(churn_flag = 0)"
        ),
    ).filter("value IS NOT NULL")
    aggregates = {
        "churned_median": quantile_sql(0.5, "churned"),
        "not_churned_median": quantile_sql(0.5, "others"),
        "mann_whitney_u": "sum(churned * (running_others - others / 2))",
        "pairs": "double(sum(churned)) * sum(others)",
        "n": "double(sum(churned + others))",
        # n^3 minus the sum of cubed tie sizes, in a form that is exactly 0 if all values are equal.
        "untied": (
            "sum(double(churned + others) * (total_churned + total_others - churned - others)"
            " * (total_churned + total_others + churned + others))"
        ),
    }
    statistics = (
        add_running_totals(counts, ["value"], ["churned", "others"], ["feature"])
        .groupBy("feature")
        .agg(*named_columns(**aggregates))
        .filter("pairs > 0")
    )
    deviation = "greatest(abs(mann_whitney_u - pairs / 2) - 0.5D, 0)"
    z_squared = (
        f"if(untied = 0, 0, pow({deviation}, 2) * 12 * n * (n - 1) / (pairs * untied))"
    )
    test_results = statistics.select(
        "feature",
        "churned_median",
        "not_churned_median",
        expr("churned_median - not_churned_median AS median_difference"),
        "mann_whitney_u",
        expr("2 * mann_whitney_u / pairs - 1 AS rank_biserial"),
        chi_square_p_value(expr(z_squared), lit(1)).alias("p_value"),
        *named_columns(
            effect_strength=_effect_size_label_sql("rank_biserial"),
            direction="if(rank_biserial > 0, 'higher', 'lower')",
        ),
    )
    all_measures = create_constant_table(
        features.sparkSession, zip(measures), "feature string"
    )
    adjusted_results = broadcast(add_adjusted_p_values(test_results))
    return all_measures.join(adjusted_results, "feature", "left")


def _add_centred_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_rank``: the value's average rank minus the overall mean rank."""
    counts = add_running_totals(
        value_counts(df, measures), ["value"], ["n"], ["feature"]
    )
    ranks = materialize(
        counts.selectExpr(
            "feature", "value", "n", "running_n - (n + total_n) / 2 AS rank"
        )
    )
    distinct_counts = dict(ranks.groupBy("feature").count().collect())
    for measure in measures:
        rank_lookup = ranks.filter(f"feature = {literal(measure)}").selectExpr(
            f"value AS {measure}", f"rank AS {measure}_rank", "n"
        )
        size_bytes = distinct_counts.get(measure, 0) * 3 * BYTES_PER_FIELD
        df = join_lookup(df, rank_lookup, [measure], weight="n", size=size_bytes).drop(
            "n"
        )
    return df


def _compute_cross_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum pairwise column products per partition; one matrix product replaces 120 SQL sums."""
    products, row_count = 0, 0
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        products = products + (columns @ columns.T).ravel()
        row_count = row_count + len(batch)
    if row_count:
        cells = np.arange(len(products), dtype=np.int32)
        yield pa.record_batch(
            {"cell": cells, "product": products, "n": [row_count] * len(cells)}
        )


def redundant_pairs(
    features: DataFrame,
    measures: Sequence[str] = MEASURES,
    minimum: float = REDUNDANT_CORRELATION,
) -> DataFrame:
    """Return measure pairs whose exact Spearman correlation is at least ``minimum`` in magnitude.

    Customers with any missing measure are excluded. Ranks are computed per distinct value and
    joined back, so customer rows are shuffled only when a rank lookup is too large to broadcast.
    """
    complete_cases = features.dropna(subset=list(measures)).selectExpr(
        "customer_id", *(f"double({measure}) AS {measure}" for measure in measures)
    )
    ranks = _add_centred_ranks(complete_cases, measures).selectExpr(
        *(f"{m}_rank" for m in measures)
    )
    matrix_sql = "sort_array(collect_list(struct(cell, product))).product"
    products = (
        ranks.mapInArrow(_compute_cross_products, "cell int, product double, n long")
        .groupBy("cell")
        .agg(*named_columns(product="sum(product)", n="sum(n)"))
        .select(*named_columns(matrix=matrix_sql, n="max(n)"))
    )
    n_measures = len(measures)
    pairs = (
        {"feature_1": measures[a], "feature_2": measures[b], "a": a, "b": b}
        for a, b in combinations(range(n_measures), 2)
    )
    denominator = (
        f"sqrt(get(matrix, a * {n_measures} + a) * get(matrix, b * {n_measures} + b))"
    )
    correlations = cross_join_settings(products, pairs).selectExpr(
        "feature_1",
        "feature_2",
        f"try_divide(get(matrix, a * {n_measures} + b), {denominator}) AS spearman_correlation",
        "n AS customers",
    )
    return correlations.filter(F.abs("spearman_correlation") >= minimum)
