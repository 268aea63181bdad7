"""Survival analysis for two-arm experiments, with an anytime-valid sequential log-rank test.

Each unit is a row with a boolean ``treated`` and the 1-based ``day`` of its event, or null if no
event occurred. Units are first aggregated by stratum and day, so each window partition holds one
row per day regardless of stratum size.

Repeating a fixed-horizon test daily inflates the false positive rate. This module instead converts
the log-rank score to a likelihood ratio averaged over a normal distribution of effects (Robbins,
1970). Under the null hypothesis, its probability of ever reaching ``1 / a`` is at most about ``a``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.intervals import CONFIDENCE
from stayscope.functions.sql import literal, named_columns

# The log hazard ratio the test is tuned to detect. The type I error rate holds for any value.
EXPECTED_EFFECT = 0.3

_ARM_CONDITIONS = {"treated": "treated", "control": "NOT treated"}
_COUNT_COLUMNS = [
    f"{arm}_{count}" for count in ("at_risk", "events") for arm in _ARM_CONDITIONS
]


def _over_clause_sql(group_by: Sequence[str], order_clause: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in group_by)} {order_clause})"


def build_life_tables(units: DataFrame, strata: Sequence[str], days: int) -> DataFrame:
    """Build a daily life table covering the first ``days`` days for every stratum that has both arms.

    Each row holds, per arm, the units ``at_risk`` at the start of the day, their ``events``, and the
    end-of-day ``survival`` rate. ``score`` is the treated arm's observed minus expected events, and
    ``information`` is its variance under the null hypothesis.
    """
    counts = units.groupBy(
        *strata, *named_columns(day=f"if(day BETWEEN 1 AND {days}, int(day), 0)")
    ).agg(
        *named_columns(
            **{
                arm: f"count_if({condition})"
                for arm, condition in _ARM_CONDITIONS.items()
            }
        )
    )
    stratum_counts = counts.groupBy(*strata).agg(
        *named_columns(
            **{f"{arm}_units": f"sum({arm})" for arm in _ARM_CONDITIONS},
            events="map_from_entries(collect_list(struct(day, struct(treated, control))))",
        )
    )
    daily_events = (
        stratum_counts.filter("treated_units > 0 AND control_units > 0")
        .selectExpr("*", f"explode(slice(sequence(0, {days}), 2, {days})) AS day")
        .select(
            "*",
            *named_columns(
                **{
                    f"{arm}_events": f"coalesce(events[day].{arm}, 0)"
                    for arm in _ARM_CONDITIONS
                }
            ),
        )
        .drop("events")
    )
    running_window = _over_clause_sql(strata, "ORDER BY day")
    survivors = {
        f"{arm}_left": f"{arm}_units - sum({arm}_events) {running_window}"
        for arm in _ARM_CONDITIONS
    }
    metrics = named_columns(
        **{f"{arm}_at_risk": f"{arm}_left + {arm}_events" for arm in _ARM_CONDITIONS},
        **{f"{arm}_survival": f"{arm}_left / {arm}_units" for arm in _ARM_CONDITIONS},
        units="treated_units + control_units",
        at_risk="treated_at_risk + control_at_risk",
        events="treated_events + control_events",
        share="treated_at_risk / greatest(at_risk, 1)",
        score="treated_events - events * share",
        information="events * share * (1 - share) * (at_risk - events) / greatest(at_risk - 1, 1)",
    )
    columns = [
        "day",
        "units",
        *_COUNT_COLUMNS,
        *(f"{arm}_survival" for arm in _ARM_CONDITIONS),
        "score",
        "information",
    ]
    return (
        daily_events.select("*", *named_columns(**survivors))
        .select("*", *metrics)
        .select(*strata, *columns)
    )


def pool_life_tables(life_tables: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Pool ``build_life_tables`` output by group, comparing arms only within each stratum.

    Survival in both arms is weighted by total stratum size, so the arms may differ in stratum mix.
    """
    sums = {
        name: f"sum({name})"
        for name in ("units", *_COUNT_COLUMNS, "score", "information")
    }
    weighted_means = {
        f"{arm}_survival": f"sum(units * {arm}_survival) / sum(units)"
        for arm in _ARM_CONDITIONS
    }
    return life_tables.groupBy(*group_by, "day").agg(
        *named_columns(**weighted_means, **sums)
    )


def add_sequential_test(
    life_tables: DataFrame,
    group_by: Sequence[str],
    confidence: float = CONFIDENCE,
    expected_effect: float = EXPECTED_EFFECT,
) -> DataFrame:
    """Add cumulative sequential test results to each day of each group's life table.

    ``days_gained`` is the treated arm's gain in restricted mean survival time. ``hazard_ratio`` is
    Peto's estimate, which suits moderate effects; it and its bounds are null while cumulative
    information is zero. The bounds and ``p_value`` are valid simultaneously for all days. ``direction``
    is null until the bounds first exclude 1, then stays -1 for fewer treated events or 1 for more.
    """
    if not 0 < confidence < 1 or not expected_effect > 0:
        raise ValueError(
            "confidence lies strictly between 0 and 1, and an expected effect above 0"
        )
    running_window = _over_clause_sql(group_by, "ORDER BY day")
    prior_variance = literal(float(expected_effect) ** 2)
    log_threshold = f"-ln(1 - {literal(confidence)})"
    running_totals = named_columns(
        days_gained=f"sum(treated_survival - control_survival) {running_window}",
        _score=f"sum(score) {running_window}",
        _information=f"sum(information) {running_window}",
    )
    estimates = named_columns(
        _spread=f"1 + {prior_variance} * _information",
        _evidence=f"({prior_variance} * _score * _score / _spread - ln(_spread)) / 2",
        _reach=f"sqrt(_spread / {prior_variance} * (ln(_spread) + 2 * {log_threshold}))",
        hazard_ratio="exp(try_divide(_score, _information))",
        ratio_lower="exp(try_divide(_score - _reach, _information))",
        ratio_upper="nullif(exp(try_divide(_score + _reach, _information)), double('inf'))",
    )
    decision_columns = named_columns(
        p_value=f"exp(-greatest(max(_evidence) {running_window}, 0D))",
        direction=f"first(if(_evidence >= {log_threshold}, int(sign(_score)), NULL), true) {running_window}",
    )
    results = (
        life_tables.select("*", *running_totals)
        .select("*", *estimates)
        .select("*", *decision_columns)
    )
    return results.drop("_score", "_information", "_spread", "_evidence", "_reach")
