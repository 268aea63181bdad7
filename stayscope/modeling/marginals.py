"""Marginal profiles (partial dependence): the mean score with one feature fixed for all rows."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.sql import literal, sql_literals, named_columns
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.shifted_means import compute_shifted_means
from stayscope.operators.joins import join_lookup
from stayscope.operators.quantiles import compute_exact_quantiles
from stayscope.operators.reshape import (
    create_constant_table,
    group_by_each,
    add_summary_columns,
)
from stayscope.schema import BLANK_LABELS
from stayscope.storage import materialize

PROFILED_NUMERIC_FEATURES = (
    "tenure_in_months",
    "monthly_charge",
    "number_of_referrals",
)
PROFILED_CATEGORICAL_FEATURES = (
    "contract",
    "internet_type",
    "premium_tech_support",
    "online_security",
    "payment_method",
)
GRID_POINTS = 15
GRID_RANGE = {"low": 0.05, "high": 0.95}


def _build_numeric_grid(background_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build an even grid between each feature's quantile bounds, rounded half up to 2 decimals."""
    points = {
        (row.feature, f"{math.floor((point + 1e-9) * 100 + 0.5) / 100:.2f}")
        for row in compute_exact_quantiles(
            background_df, features, GRID_RANGE
        ).collect()
        for point in np.linspace(row.low, row.high, GRID_POINTS)
    }
    return create_constant_table(
        background_df.sparkSession, points, "feature string, grid_value string"
    )


def _build_categorical_grid(
    background_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    filled_df = background_df.selectExpr(
        *(f"coalesce({f}, {literal(BLANK_LABELS.get(f))}) AS {f}" for f in features)
    )
    categories_df = group_by_each(
        filled_df, features, "string", named_columns(n="count(*)"), value="grid_value"
    )
    return categories_df.filter("grid_value IS NOT NULL").drop("n")


def marginal_profiles(
    model: LogisticModel,
    background_df: DataFrame,
    numeric_features: Sequence[str] = PROFILED_NUMERIC_FEATURES,
    categorical_features: Sequence[str] = PROFILED_CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute the mean probability over ``background_df`` for each feature and grid value.

    Fixing a feature replaces its log-odds contribution with a constant, so all grid values are
    averaged in one scan. Unseen categories share one constant, so the number of categorical shifts
    on the driver is bounded by the model's categories, and per-customer cost does not grow with it.
    """
    features = [*numeric_features, *categorical_features]
    require_columns(background_df, features, "profiling")
    effects_sql = f"array({', '.join(map(model.effect, features))}) AS own"
    background_df = materialize(
        model.score(background_df).selectExpr(
            *features, "log_odds", "probability", effects_sql
        )
    )

    def build_effect_branch(feature: str) -> str:
        source = (
            "try_cast(grid_value AS double)"
            if feature in numeric_features
            else "grid_value"
        )
        return f"WHEN {literal(feature)} THEN {model.effect(feature, source)}"

    grid_df = materialize(
        _build_numeric_grid(background_df, numeric_features)
        .unionByName(_build_categorical_grid(background_df, categorical_features))
        .selectExpr(
            "*",
            f"int(array_position(array({sql_literals(features)}), feature)) - 1 AS slot",
            f"CASE feature {' '.join(map(build_effect_branch, features))} END AS effect",
        )
    )
    shift_rows = grid_df.groupBy("slot", "effect").count().collect()
    shift_counts = {(slot, effect): count for slot, effect, count in shift_rows}
    base_log_odds_df = background_df.selectExpr(
        "transform(own, share -> log_odds - share) AS log_odds"
    )
    means_df = create_constant_table(
        background_df.sparkSession,
        (
            (*shift, shift_counts[shift], mean)
            for shift, mean in compute_shifted_means(
                base_log_odds_df, shift_counts
            ).items()
        ),
        "slot int, effect double, uses long, mean_probability double",
    )
    baseline_df = background_df.select(*named_columns(unchanged="avg(probability)"))
    return add_summary_columns(
        join_lookup(grid_df, means_df, ["slot", "effect"], "uses"), baseline_df
    ).selectExpr(
        "feature",
        "grid_value",
        "mean_probability",
        "mean_probability - unchanged AS change_from_background",
    )
