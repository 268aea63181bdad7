"""Uplift evaluation: whether a ranking orders units by treatment effect rather than by risk.

Units are defined as in ``experiments`` and ranked by ``covariate``. Each gets a ``gain``, whose
mean over any prespecified group estimates that group's treatment effect. Gains are aggregated by
covariate value before ranking, so tied units stay together in a single row.
The curve and its test follow Yadlowsky, Fleming, Shah, Brunskill and Wager (2021).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from stayscope.functions.sql import named_columns
from stayscope.operators.experiments import COVARIATE_SLOPE_SQL
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import add_running_totals, small_table_window
from stayscope.storage import materialize

STEPS = 20
MAX_STEPS = 10_000

_SUM_COLUMNS = ("units", "gain", "squares")


def compute_ranked_gains(units: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Aggregate ``units``, ``gain`` and ``squares`` by ``covariate`` and count the units ``ahead``.

    A unit's gain is its residual from the within-stratum regression on the covariate, divided by
    its arm's share of the stratum and negated for controls. The overall mean equals the pooled
    ``adjusted_effect``. Strata missing an arm are dropped. The input is read twice and must have no
    null strata.
    """
    stratum_fits = units.groupBy(*strata).agg(
        *named_columns(
            size="count(*)",
            share="count_if(treated) / count(*)",
            slope=f"coalesce({COVARIATE_SLOPE_SQL}, 0)",
            intercept="avg(outcome) - slope * avg(covariate)",
        )
    )
    gain_sql = (
        "(outcome - intercept - slope * covariate) / if(treated, share, share - 1)"
    )
    by_covariate = (
        join_lookup(units, materialize(stratum_fits), strata, "size")
        .filter("share > 0 AND share < 1")
        .groupBy("covariate")
        .agg(
            *named_columns(
                units="count(*)",
                gain=f"sum({gain_sql})",
                squares=f"sum(pow({gain_sql}, 2))",
            )
        )
    )
    ranked = add_running_totals(by_covariate, [desc("covariate")], ["units"])
    return ranked.selectExpr(
        "covariate", *_SUM_COLUMNS, "running_units - units AS ahead", "total_units"
    )


def _variance_of_mean_sql(count_col: str, sum_col: str, sum_squares_col: str) -> str:
    sum_squared_deviations = (
        f"greatest({sum_squares_col} - try_divide(pow({sum_col}, 2), {count_col}), 0D)"
    )
    return (
        f"try_divide({sum_squared_deviations}, double({count_col}) * ({count_col} - 1))"
    )


def build_targeting_curve(ranked_gains: DataFrame, steps: int = STEPS) -> DataFrame:
    """Estimate the effect of treating only the top-ranked units at ``steps`` evenly spaced cutoffs.

    Takes the output of ``compute_ranked_gains``. ``effect`` is the mean gain of the ``units`` whose
    covariate is at least ``lowest``, and ``advantage`` is that effect minus the overall effect.
    Tied covariates are assigned to the step where they start, so some steps may have no row. A
    standard error is null if it would be based on a single unit.
    """
    if not 1 <= steps <= MAX_STEPS:
        raise ValueError(f"a curve has 1 to {MAX_STEPS} steps")
    by_step = ranked_gains.groupBy(
        *named_columns(step=f"int(ahead * {steps} DIV total_units) + 1")
    ).agg(
        *named_columns(
            lowest="min(covariate)", **{name: f"sum({name})" for name in _SUM_COLUMNS}
        )
    )
    step_window = small_table_window("step")
    following_window = step_window.rowsBetween(1, steps)
    cutoff_totals = by_step.select(
        "step",
        "lowest",
        *(F.sum(name).over(step_window).alias(f"top_{name}") for name in _SUM_COLUMNS),
        *(
            F.sum(name).over(following_window).alias(f"rest_{name}")
            for name in _SUM_COLUMNS
        ),
    )
    top_variance, rest_variance = (
        _variance_of_mean_sql(*(f"{side}_{name}" for name in _SUM_COLUMNS))
        for side in ("top", "rest")
    )

    def scale_by_rest_share(expr: str) -> str:
        return f"if(rest_units IS NULL, 0D, (1 - share) * {expr})"

    return cutoff_totals.select(
        "step",
        "lowest",
        *named_columns(
            units="top_units",
            share="top_units / (top_units + coalesce(rest_units, 0))",
            gain="top_gain",
            effect="top_gain / top_units",
            standard_error=f"sqrt({top_variance})",
            advantage=scale_by_rest_share("(effect - rest_gain / rest_units)"),
            advantage_error=scale_by_rest_share(
                f"sqrt({top_variance} + {rest_variance})"
            ),
        ),
    )


def compute_qini_coefficient(ranked_gains: DataFrame) -> DataFrame:
    """Return the Qini coefficient as one row for ``add_confidence_interval`` and ``add_p_value``.

    ``adjusted_effect`` tests the ranking as a whole. It is the covariance of gain and rank, which
    equals the area between the per-unit gain curves of ranked and random targeting. It is null for
    empty input and 0 if all units are tied.
    """
    weighted = ranked_gains.select(
        "*", *named_columns(height="0.5D - (ahead + units / 2) / total_units")
    )
    mean_gain = "sum(gain) / sum(units)"
    weighted_units, weighted_gain, weighted_squares = (
        f"sum(height * height * {name})" for name in _SUM_COLUMNS
    )
    sum_squared_deviations = f"greatest({weighted_squares} - 2 * {mean_gain} * {weighted_gain} + pow({mean_gain}, 2) * {weighted_units}, 0D)"
    return weighted.select(
        *named_columns(
            adjusted_effect="sum(height * gain) / sum(units)",
            standard_error=f"sqrt({sum_squared_deviations}) / sum(units)",
        )
    )
