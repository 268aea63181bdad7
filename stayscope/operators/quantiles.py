"""Exact quantiles computed without collecting a group's values in a single task.

Spark's ``percentile`` and ``median`` merge all distinct values of a group in a single task. This
module counts each value, computes cumulative counts block by block, and derives each quantile from
the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayscope.functions.sql import literal, named_columns
from stayscope.operators.ordering import add_running_totals
from stayscope.operators.reshape import group_by_each


def value_counts(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null numeric value per group and column, as ``feature, value, n``."""
    counts = group_by_each(
        df, columns, "double", named_columns(n="count(*)"), within=within
    )
    return counts.filter("value IS NOT NULL")


def quantile_sql(probability: float, count_column: str = "n") -> str:
    """Return a SQL aggregate for a linearly interpolated quantile of ``value``.

    The aggregate expects value counts accumulated in ascending order by ``add_running_totals``.
    """
    position = f"({literal(float(probability))} * (total_{count_column} - 1))"
    lower, upper = (
        f"min(value) FILTER (WHERE {count_column} > 0 AND running_{count_column} > {round_func}({position}))"
        for round_func in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles for each group and column with non-null values."""
    group_keys = [*within, "feature"]
    cumulative_counts = add_running_totals(
        value_counts(df, columns, within), ["value"], ["n"], group_keys
    )
    quantiles = {
        name: quantile_sql(probability) for name, probability in probabilities.items()
    }
    return cumulative_counts.groupBy(*group_keys).agg(
        *named_columns(n="sum(n)", **quantiles)
    )
