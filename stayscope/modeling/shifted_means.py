"""Mean predicted probability of a set of customers under any number of log-odds shifts.

Scoring every customer once per shift would cost O(customers * shifts). For any set of customers,
however, the mean is an analytic function of the shift within pi of the real axis. On an interval of
width 2, interpolation at 20 Chebyshev nodes is therefore accurate to double precision (Trefethen,
2013, theorem 8.2), so no interval needs more than 20 scores per customer.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from stayscope.functions.sql import named_columns, sigmoid
from stayscope.operators.reshape import create_constant_table, add_summary_columns

POINTS = 20

# An index into the log-odds array column, and the offset to add to that element.
Shift = tuple[int, float]


def _group_shifts_by_interval(shifts: Iterable[Shift]) -> dict[Shift, np.ndarray]:
    """Group the distinct shifts by array index and interval centre (the nearest even number)."""
    intervals = defaultdict(set)
    for slot, shift in shifts:
        intervals[slot, 2.0 * round(shift / 2)].add(shift)
    return {
        interval: np.array(sorted(requested))
        for interval, requested in intervals.items()
    }


def _measure(rows: DataFrame, shifts: Iterable[Shift]) -> dict[Shift, float]:
    table = create_constant_table(rows.sparkSession, shifts, "slot int, shift double")
    with_shifts = add_summary_columns(
        rows, table.selectExpr("collect_set(struct(slot, shift)) AS shifts")
    )
    means = (
        with_shifts.select("log_odds", inline("shifts"))
        .groupBy("slot", "shift")
        .agg(*named_columns(mean=f"avg({sigmoid('log_odds[slot] + shift')})"))
    )
    return {(slot, shift): mean for slot, shift, mean in means.collect()}


def compute_shifted_means(
    rows: DataFrame, shifts: Iterable[Shift]
) -> dict[Shift, float]:
    """Return the mean probability per shift of the ``log_odds`` array, or {} for empty input."""
    intervals = _group_shifts_by_interval(shifts)
    nodes = chebyshev.chebpts1(POINTS)
    eval_points = {
        (slot, centre): requested if len(requested) <= POINTS else centre + nodes
        for (slot, centre), requested in intervals.items()
    }
    exact_means = _measure(
        rows, [(slot, x) for (slot, _), points in eval_points.items() for x in points]
    )
    if not exact_means:
        return {}
    means = {}
    for (slot, centre), requested in intervals.items():
        values = [exact_means[slot, x] for x in eval_points[slot, centre]]
        if len(requested) > POINTS:
            coefficients = chebyshev.chebfit(nodes, values, POINTS - 1)
            values = np.clip(chebyshev.chebval(requested - centre, coefficients), 0, 1)
        means |= {
            (slot, float(shift)): float(mean) for shift, mean in zip(requested, values)
        }
    return means
