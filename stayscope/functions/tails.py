"""The chi-square survival function (upper tail probability), which Spark SQL does not provide.

It runs once per hypothesis test, after Spark has aggregated customer rows into test statistics.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Smaller p-values are reported as 0 because doubles lose precision near the underflow limit.
MIN_P_VALUE = 1e-300


def chi_square_tail(statistic: float, degrees: int) -> float:
    """Return P(X >= statistic) for a chi-square variable with integer degrees of freedom.

    Every two degrees of freedom add one Poisson-like term (Abramowitz and Stegun 26.4.8), so the
    tail is a finite sum. Terms far from the largest are negligible in double precision and skipped.
    """
    if statistic <= 0 or degrees < 1:
        return 1.0
    half = statistic / 2
    n_terms = degrees // 2
    is_odd = degrees % 2
    peak = min(int(half), n_terms)
    radius = int(10 * math.sqrt(half)) + 50
    powers = (
        i + is_odd / 2
        for i in range(max(0, peak - radius), min(n_terms, peak + radius))
    )
    p_value = math.fsum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers
    )
    if is_odd:
        p_value += math.erfc(math.sqrt(half))
    return min(p_value, 1.0) if p_value >= MIN_P_VALUE else 0.0


def _chi_square_tail_batch(statistics: pd.Series, degrees: pd.Series) -> pd.Series:
    tests = zip(statistics, degrees)
    p_values = [
        np.nan if pd.isna(stat) else chi_square_tail(stat, int(dof))
        for stat, dof in tests
    ]
    return pd.Series(p_values, dtype="float64")


def chi_square_p_value(statistic: Column, degrees: Column) -> Column:
    """Apply ``chi_square_tail`` as a pandas UDF; a null statistic yields null."""
    return pandas_udf(_chi_square_tail_batch, DoubleType())(statistic, degrees)
