"""Tests for raking (iterative proportional fitting) and sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm import mixing
from stayscope.llm.mixing import (
    TemperedShares,
    UnmetTargets,
    Weights,
    fit_mixture,
    rake,
)
from stayscope.llm.queries import balanced_sample
from stayscope.llm.topics import fit_topics
from tests.llm.made_up import generate_text, table, with_clashing_columns

TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "lang": pa.string(),
        "topic": pa.int32(),
    }
).append(pa.field("n_tokens", pa.int64()))
GRID = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
UNIFORM_WEIGHTS = np.ones(2)


def label_with_topics(documents, **options):
    return fit_topics(documents, **options).label(documents)


def test_raking_meets_marginal_targets_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 100, 100])
    assert tokens * rake(tokens, GRID, [UNIFORM_WEIGHTS, UNIFORM_WEIGHTS], 120)[
        0
    ] == pytest.approx([40, 20, 20, 40])


def test_raking_redistributes_shortfall_from_exhausted_cells_and_levels():
    tokens = np.array([1000.0, 1000, 1000, 10])
    allocated = (
        tokens * rake(tokens, GRID, [np.array([7.0, 3]), UNIFORM_WEIGHTS], 2000)[0]
    )
    assert (allocated <= tokens).all() and allocated[3] == 10
    assert allocated == pytest.approx([410, 990, 590, 10], rel=1e-3)
    assert rake(np.array([900.0, 100]), [np.arange(2)], [UNIFORM_WEIGHTS], 550)[
        0
    ] == pytest.approx([0.5, 1])


def test_sample_meets_three_targets_despite_source_skew(spark):
    rng, rows = random.Random(14), []
    for doc_id in range(30_000):
        source = rng.choices(["hot", "a", "b", "banned", None], [60, 15, 15, 5, 5])[0]
        lang = "en" if rng.random() < (0.9 if source == "hot" else 0.5) else "fr"
        rows.append(
            (doc_id, source, lang, rng.choice([0, 0, 1, 2]), rng.randint(1, 200))
        )
    documents = table(spark, rows, TOKEN_COUNT_SCHEMA)
    targets = {
        "source": Weights({"hot": 2, "a": 1, "b": 1}),
        "lang": Weights({"fr": 0.4}, rest=0.6),
        "topic": TemperedShares(0, levels=1),
    }
    mixture = fit_mixture(documents, targets, token_share=0.2)
    for margin in mixture.margins.collect():
        assert margin.expected_tokens == pytest.approx(margin.target_tokens)

    sampled_rows = mixture.sample(documents).collect()
    shares = Counter()
    token_budget = 0.2 * sum(row[-1] for row in rows)
    for row in sampled_rows:
        shares.update(
            dict.fromkeys(
                [row.source, row.lang, row.topic > 0], row.n_tokens / token_budget
            )
        )
    expected = {
        "hot": 0.5,
        "a": 0.25,
        "b": 0.25,
        "en": 0.6,
        "fr": 0.4,
        False: 0.5,
        True: 0.5,
    }
    assert dict(shares) == pytest.approx(expected, abs=0.03)
    assert sorted(mixture.sample(documents.repartition(5)).collect()) == sorted(
        sampled_rows
    )
    assert sorted(mixture.sample(documents, seed=1).collect()) != sorted(sampled_rows)


def test_thousand_sources_get_equal_token_shares(spark):
    rows = [(i, f"s{i}", "en", 0, 100) for i in range(999)]
    rows += [(999 + i, "hot", "en", 0, 50) for i in range(999)]
    documents = table(spark, rows, TOKEN_COUNT_SCHEMA)
    sampled_rows = fit_mixture(documents).sample(documents).collect()
    tokens_per_source = 0.5 * 999 * 150 / 1000
    assert len(sampled_rows) == pytest.approx(750, abs=50)
    for row in sampled_rows:
        assert row.probability == pytest.approx(
            tokens_per_source / (999 * 50 if row.source == "hot" else 100)
        )


def test_high_cardinality_dimensions_meet_marginal_targets(spark):
    rows = [
        (n, f"s{n // 2}", f"l{(n + 1) // 2 % 1500}", n % 2, 10) for n in range(3000)
    ]
    margins = fit_mixture(table(spark, rows, TOKEN_COUNT_SCHEMA)).margins.collect()
    assert Counter(row.dimension for row in margins) == {
        "source": 1500,
        "lang": 1500,
        "topic": 2,
    }
    assert all(
        row.expected_tokens == pytest.approx(row.target_tokens) for row in margins
    )


@pytest.mark.parametrize("token_share", [0.5, 1])
@pytest.mark.filterwarnings("ignore::stayscope.llm.mixing.UnmetTargets")
def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch, token_share):
    rng = random.Random(21)
    sources = [None, *["hot"] * 150, *(f"s{n}" for n in range(300))]
    rows = [
        (
            doc_id,
            rng.choice(sources),
            rng.choice(["en", "fr", "xx", None]),
            0,
            rng.randint(1, 200),
        )
        for doc_id in range(4000)
    ]
    documents = table(spark, rows, TOKEN_COUNT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS cell", "3 AS salt"
    )
    language_weights = Weights({"en": 2, "xx": int(token_share), "absent": 1}, rest=3)
    targets = {"source": TemperedShares(0), "lang": language_weights}
    monkeypatch.setattr(mixing, "PATIENCE", 2)
    monkeypatch.setattr(mixing, "MIN_PROGRESS", 1)

    def fit_and_summarize():
        mixture = fit_mixture(documents, targets, token_share)
        probabilities = {
            row[:-1]: row.probability for row in mixture.sample(documents).collect()
        }
        assert probabilities
        margins = {row[:3]: row.expected_tokens for row in mixture.margins.collect()}
        return probabilities | margins | {"met": 1 - mixture.residual}

    in_memory_result = fit_and_summarize()
    monkeypatch.setattr(mixing, "LOCAL_BYTES", 0)
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 1000)
    monkeypatch.delattr(mixing, "rake")
    assert fit_and_summarize() == pytest.approx(in_memory_result, rel=1e-9)


def test_full_token_share_samples_all_edge_case_rows_with_tokens(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (3, "? !"),
        (None, "longer words", None, "b"),
    ]
    rows += [(4, "Longer, WORDS " * 100_000, "fr", None)] * 2
    documents = label_with_topics(with_clashing_columns(table(spark, rows)))
    sampled_rows = (
        fit_mixture(documents, token_share=1).sample(documents).drop("text").collect()
    )
    assert [(row.doc_id, row.n_tokens) for row in sampled_rows] == [
        (3, 2),
        (None, 2),
        *[(4, 200_000)] * 2,
    ]
    assert all(
        row.probability == pytest.approx(1) and row.cell == "mine"
        for row in sampled_rows
    )
    assert (
        sampled_rows[0].topic is None
        and sampled_rows[2].topic == sampled_rows[3].topic is not None
    )


def test_empty_input_returns_empty_sample(spark):
    documents = label_with_topics(table(spark, []))
    assert fit_mixture(documents).sample(documents).collect() == []


def test_rejects_invalid_targets(spark):
    with pytest.raises(ValueError, match="not negative"):
        Weights({"a": -1})
    with pytest.raises(ValueError, match="token share"):
        fit_mixture(table(spark, [], TOKEN_COUNT_SCHEMA), token_share=1.5)


def test_balanced_sample_upweights_low_resource_languages(spark, data_dir, tmp_path):
    sample_df = balanced_sample(spark, data_dir, str(tmp_path))
    rates = dict(sample_df.groupBy("lang").avg("probability").collect())
    assert (
        0 < rates["en"] < 0.5 < rates["es"] <= 1 and sample_df.first().residual < 1e-6
    )
    margins = spark.read.parquet(str(tmp_path / "mixing_margins")).filter(
        "dimension = 'topic'"
    )
    assert all(
        row.expected_tokens == pytest.approx(row.tokens / 2)
        for row in margins.collect()
    )


def test_probabilities_match_per_document_raking(spark):
    rng = random.Random(22)
    rows = [
        (
            doc_id,
            rng.choice("aaabc"),
            rng.choice("xxy"),
            rng.choice([0, 1, 1]),
            rng.randint(1, 99),
        )
        for doc_id in range(600)
    ]
    shares = [{"a": 0.2, "b": 0.5, "c": 0.3}, {"x": 0.4, "y": 0.6}, {0: 0.5, 1: 0.5}]
    token_budget, probabilities = 0.1 * sum(row[4] for row in rows), [1.0] * len(rows)
    for column, target_shares in list(enumerate(shares, 1)) * 50:
        expected_tokens = Counter()
        for row, probability in zip(rows, probabilities):
            expected_tokens[row[column]] += probability * row[4]
        factors = [
            token_budget * target_shares[row[column]] / expected_tokens[row[column]]
            for row in rows
        ]
        probabilities = [
            probability * factor for probability, factor in zip(probabilities, factors)
        ]

    documents = table(spark, rows, TOKEN_COUNT_SCHEMA)
    targets = dict(zip(["source", "lang", "topic"], map(Weights, shares)))
    sampled_rows = (
        fit_mixture(documents, targets, token_share=0.1).sample(documents).collect()
    )
    assert len(sampled_rows) > 30
    assert all(
        row.probability == pytest.approx(probabilities[row.doc_id])
        for row in sampled_rows
    )


def test_conflicting_targets_warn_and_first_takes_precedence(spark):
    documents = table(
        spark, [(1, "a", "en", 0, 1000), (2, "b", "fr", 0, 1000)], TOKEN_COUNT_SCHEMA
    )
    targets = {"source": Weights({"a": 1, "b": 1}), "lang": Weights({"en": 7, "fr": 3})}
    with pytest.warns(UnmetTargets, match="40.0%"):
        mixture = fit_mixture(documents, targets)
    assert mixture.residual == pytest.approx(0.4)
    margins = mixture.margins.filter("tokens > 0").collect()
    assert [row.expected_tokens for row in margins] == pytest.approx([500] * 4)


def test_rows_with_null_ids_are_sampled_independently(spark):
    documents = table(spark, [(None, f"text {i}", "en") for i in range(400)])
    documents = documents.selectExpr("*", "2 AS n_tokens")
    assert (
        160
        < fit_mixture(documents, {"lang": TemperedShares(1)}).sample(documents).count()
        < 240
    )


def test_synthetic_topics_are_recovered_across_languages_and_reweighted(spark):
    rng = random.Random(23)
    language_vocab = {
        "x": generate_text(rng, 300, "bcdf").split(),
        "y": generate_text(rng, 300, "ghjq").split(),
    }
    topic_vocab = [generate_text(rng, 40).split() for _ in range(3)]
    rows, true_topics = [], []
    for doc_id in range(900):
        lang = rng.choice("xxy")
        size = rng.randint(60, 400)
        true_topics.append(rng.choice([0, 0, 0, 1, 2]))
        words = rng.choices(language_vocab[lang], k=size) + rng.choices(
            topic_vocab[true_topics[-1]], k=size // 4
        )
        rows.append((doc_id, " ".join(words), lang))
    documents = label_with_topics(table(spark, rows), topics=3, start_texts=150)
    topic_pairs = {(true_topics[row.doc_id], row.topic) for row in documents.collect()}
    assert len(topic_pairs) == len({topic for _, topic in topic_pairs}) == 3

    targets = {"topic": Weights({dict(topic_pairs)[2]: 3}, rest=1)}
    sampled_rows = (
        fit_mixture(documents, targets, token_share=0.2).sample(documents).collect()
    )
    assert np.mean(
        [true_topics[row.doc_id] == 2 for row in sampled_rows]
    ) == pytest.approx(0.75, abs=0.08)
