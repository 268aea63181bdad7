"""Tests for estimating the toxic class prior from positive labels only. Insults are synthetic."""

import random

import numpy as np
import pytest

from stayscope.llm.priors import best_bin_estimate, estimate_prior
from tests.llm.made_up import generate_text, table, with_clashing_columns
from tests.llm.test_toxicity import make_toxic_text


def test_estimate_uses_purest_bin_with_enough_examples():
    """The first bin is pure but has only one example; bins from the third on include negatives."""
    corpus_counts = np.array([1, 799, 2200, 7000])
    positive_counts = np.array([1, 799, 150, 50])
    assert best_bin_estimate(corpus_counts, positive_counts) == pytest.approx(0.1)


@pytest.mark.parametrize("one_in", [3, 12])
def test_recovers_known_class_prior(spark, one_in):
    rng = random.Random(one_in)
    rows = [
        (n, generate_text(rng, 60) if n % one_in else make_toxic_text(rng, 60))
        for n in range(3000)
    ]
    rows += [(None, None), (4000, ""), *rows[1:2] * 1500]
    positive_ids = [(n,) for n in [*range(0, 1500, one_in), 0, None, 77777]]
    prior = estimate_prior(
        with_clashing_columns(table(spark, rows)), table(spark, positive_ids)
    )
    assert prior == pytest.approx(3000 / one_in / len(rows), rel=0.1)


@pytest.mark.parametrize("size", [0, 40])
def test_rejects_positives_indistinguishable_from_corpus(spark, size):
    documents = table(spark, [(n, "the same words") for n in range(size)])
    with pytest.raises(ValueError, match="cannot be told"):
        estimate_prior(documents, table(spark, [(n,) for n in range(10)]))
