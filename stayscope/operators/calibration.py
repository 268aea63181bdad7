"""Calibration of predicted churn probabilities against observed churn rates."""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number

from stayscope.checks import DataCheckError
from stayscope.functions.sql import literal, named_columns, sigmoid, total
from stayscope.operators.metrics import BRIER_SCORE, CLASS_COUNTS
from stayscope.operators.ordering import add_running_totals, small_table_window
from stayscope.operators.reshape import add_summary_columns
from stayscope.storage import materialize

BINS = 10
# Probabilities are clipped this far from 0 and 1, where their log-odds would be infinite.
PROBABILITY_EPSILON = 1e-6
# A small L2 penalty that keeps the slope finite when the scores separate the classes perfectly.
SLOPE_PENALTY = 1e-6
MAX_NEWTON_PASSES = 100


def clip_probability_sql(probability: str) -> str:
    """Return SQL that clips a probability to ``[PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON]``."""
    return f"least(greatest({probability}, {literal(PROBABILITY_EPSILON)}), {literal(1 - PROBABILITY_EPSILON)})"


class Calibration:
    """Calibration metrics for ``probability`` against ``churn_flag``, from one scan of the scores."""

    def __init__(self, scored: DataFrame, bins: int = BINS) -> None:
        by_score = scored.groupBy(
            *named_columns(probability=clip_probability_sql("probability"))
        )
        self._bins = bins
        self._counts = materialize(
            by_score.agg(*named_columns(n="count(*)", **CLASS_COUNTS))
        )

    @cached_property
    def table(self) -> DataFrame:
        """Predicted and observed churn rates per quantile bin; tied scores share a bin.

        A score is above quantile ``k`` exactly when its first position in sorted order exceeds
        ``k (n - 1) / bins``, so bins are derived from positions without computing bin edges. If the
        lowest score spans several quantiles, it is assigned to the first bin that extends past it.
        """
        span = "greatest(total_n - 1, 1)"
        upper_edge = f"""if(running_n = n,
            {self._bins} * (n - 1) DIV {span} + 1,
            ({self._bins} * (running_n - n) + {span} - 1) DIV {span})"""
        metrics = {
            "customers": "sum(n)",
            "mean_probability": "sum(n * probability) / sum(n)",
            "observed_churn_rate": "sum(positives) / sum(n)",
            "absolute_error": "abs(mean_probability - observed_churn_rate)",
        }
        return (
            add_running_totals(self._counts, ["probability"], ["n"])
            .groupBy(*named_columns(upper_edge=upper_edge))
            .agg(*named_columns(**metrics))
            .select(
                row_number().over(small_table_window("upper_edge")).alias("bin_no"),
                *metrics,
            )
        )

    @cached_property
    def summary(self) -> DataFrame:
        """One row: Brier score, log loss, calibration error, intercept and slope (ideally 0, 1)."""
        intercept, slope = self.line or (None, None)
        losses = self._counts.select(
            *named_columns(
                customers=total("n"),
                brier_score=BRIER_SCORE,
                log_loss=(
                    "-sum(positives * ln(probability) + negatives * ln(1 - probability)) / sum(n)"
                ),
            )
        )
        calibration_metrics = self.table.select(
            *named_columns(
                expected_calibration_error="sum(customers * absolute_error) / sum(customers)",
                calibration_bins="count(*)",
                calibration_intercept=f"double({literal(intercept)})",
                calibration_slope=f"double({literal(slope)})",
            )
        )
        return add_summary_columns(losses, calibration_metrics)

    @cached_property
    def line(self) -> tuple[float, float] | None:
        """Intercept and slope of a logistic regression of the outcome on the scores' log-odds.

        None unless both classes are present. Newton's method runs one aggregation per iteration and
        reaches full precision in a few. A step that overshoots is halved until the loss decreases.
        """
        if not self._counts.selectExpr(
            "sum(positives) > 0 AND sum(negatives) > 0"
        ).first()[0]:
            return None
        coefficients = np.array([0.0, 1.0])
        step = np.zeros(2)
        best_loss = np.inf
        for _ in range(MAX_NEWTON_PASSES):
            loss, gradient, hessian = self._loss_at(*(coefficients - step))
            if loss > best_loss * (1 + 1e-12):
                step /= 2
                continue
            coefficients = coefficients - step
            best_loss = loss
            step = np.linalg.solve(hessian, gradient)
            if np.abs(step).max() < 1e-7:
                return tuple((coefficients - step).tolist())
            step *= min(1, 2 * (1 + np.abs(coefficients).max()) / np.abs(step).max())
        raise DataCheckError("the calibration line did not converge")

    def _loss_at(
        self, intercept: float, slope: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        fitted = self._counts.select(
            "*",
            *named_columns(
                x="ln(probability / (1 - probability))",
                z=f"{literal(intercept)} + {literal(slope)} * x",
                residual=f"negatives * {sigmoid('z')} - positives * {sigmoid('-z')}",
                weight=f"n * {sigmoid('z')} * {sigmoid('-z')}",
            ),
        )
        loss, intercept_gradient, slope_gradient, w, wx, wxx = fitted.selectExpr(
            "sum(n * log1p(exp(-abs(z))) + if(z > 0, negatives, positives) * abs(z))",
            "sum(residual)",
            "sum(residual * x)",
            "sum(weight)",
            "sum(weight * x)",
            "sum(weight * x * x)",
        ).first()
        return (
            loss + SLOPE_PENALTY * slope**2 / 2,
            np.array([intercept_gradient, slope_gradient + SLOPE_PENALTY * slope]),
            np.array([[w, wx], [wx, wxx + SLOPE_PENALTY]]),
        )
