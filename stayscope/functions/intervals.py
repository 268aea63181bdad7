"""Closed-form confidence intervals for rates, as SQL expressions over counts."""

from statistics import NormalDist

from stayscope.functions.sql import literal

CONFIDENCE = 0.95


def critical_value(confidence: float) -> float:
    """Return the two-sided normal critical value, about 1.96 at 95% confidence."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie strictly between 0 and 1")
    return -NormalDist().inv_cdf((1 - confidence) / 2)


def wilson_bounds(events: str, trials: str, confidence: float) -> tuple[str, str]:
    """Return SQL for the Wilson score interval of ``events / trials``; null for zero trials."""
    z = literal(critical_value(confidence))
    center = f"{events} + {z} * {z} / 2"
    variance = f"try_divide(double({events}) * ({trials} - {events}), {trials})"
    margin = f"{z} * sqrt({variance} + {z} * {z} / 4)"
    denominator = f"({trials} + {z} * {z})"
    return (
        f"if({trials} > 0 AND {events} = 0, 0D, ({center} - {margin}) / {denominator})",
        f"if({trials} > 0 AND {events} = {trials}, 1D, ({center} + {margin}) / {denominator})",
    )


def rate_ratio_bounds(
    events: str, trials: str, other_events: str, other_trials: str, confidence: float
) -> tuple[str, str]:
    """Return SQL for the log-scale interval of a rate ratio; null if either group has no trials.

    A continuity correction of 0.5 is added to every count to keep bounds finite with zero events.
    """
    a, m, b, n = (
        f"({count} + 0.5D)" for count in (events, trials, other_events, other_trials)
    )
    log_ratio = f"ln(({a} / {m}) / ({b} / {n}))"
    margin = f"{literal(critical_value(confidence))} * sqrt(1 / {a} - 1 / {m} + 1 / {b} - 1 / {n})"
    has_trials = f"{trials} > 0 AND {other_trials} > 0"
    return (
        f"if({has_trials}, exp({log_ratio} - {margin}), NULL)",
        f"if({has_trials}, exp({log_ratio} + {margin}), NULL)",
    )
