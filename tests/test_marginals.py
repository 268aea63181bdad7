"""Tests for marginal profiles of high-cardinality features against brute-force scoring."""

import numpy as np
from pytest import approx

from stayscope.modeling import shifted_means
from stayscope.modeling.encoding import Term
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.marginals import marginal_profiles
from stayscope.operators.reshape import create_constant_table
from tests.compare import index_by


def test_high_cardinality_profiles_need_few_scores_per_customer(spark, monkeypatch):
    rng = np.random.default_rng(1)
    effects = np.append(rng.uniform(-3, 3, 999), -20)
    charges = rng.normal(0, 2, 1500)
    offers = [str(n % 1000) for n in range(1500)]
    terms = {
        Term(str(n), "level", "offer", str(n), 0, 0, 1): e
        for n, e in enumerate(effects)
    }
    model = LogisticModel(
        -1.0, terms | {Term("charge", "numeric", "charge", "", 0, 0, 1): 1.0}
    )
    background_df = create_constant_table(
        spark, zip(charges, offers), "charge double, offer string"
    )

    original_measure = shifted_means._measure
    evaluated_shifts = []

    def measure_spy(df, shifts):
        evaluated_shifts.extend(shifts)
        return original_measure(df, shifts)

    monkeypatch.setattr(shifted_means, "_measure", measure_spy)
    profiles_df = marginal_profiles(model, background_df, ["charge"], ["offer"])
    rows_by_offer = index_by(profiles_df.filter("feature = 'offer'"), "grid_value")
    expected = np.mean(1 / (1 + np.exp(1 - charges - effects[:, None])), axis=1)
    means = [rows_by_offer[str(n)].mean_probability for n in range(1000)]
    assert means == approx(expected, rel=1e-13, abs=0)
    assert len(evaluated_shifts) < 80


def test_empty_input_has_no_shifted_means(spark):
    empty_df = create_constant_table(spark, [], "log_odds array<double>")
    assert shifted_means.compute_shifted_means(empty_df, [(0, 0.5)]) == {}
