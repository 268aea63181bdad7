"""Tests that speculative root splits reduce data passes without changing the boosted trees."""

from dataclasses import astuple
from unittest.mock import Mock

from pytest import approx

from stayscope.modeling import growing
from tests.test_forest import examples


def test_speculative_root_splits_reduce_passes_and_match_two_pass_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(
        growing, "sum_over_batches", spy := Mock(wraps=growing.sum_over_batches)
    )
    train_data = examples(spark, 2)
    params = {"rounds": 20, "rate": 0.05, "depth": 2, "least": 20}
    speculative = growing.train_boosted_trees(train_data, **params)
    assert spy.call_count < 1.5 * params["rounds"]

    spy.reset_mock()
    monkeypatch.setattr(growing, "GUESSES", 0)
    baseline = growing.train_boosted_trees(train_data, **params)
    assert spy.call_count == 40
    for actual, expected in zip(astuple(speculative), astuple(baseline)):
        assert actual == approx(expected)
