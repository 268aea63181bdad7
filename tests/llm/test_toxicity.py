"""Tests for positive-unlabelled toxicity classification. All insults are synthetic nonsense."""

import math
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm.cues import (
    STEM_BYTES,
    _count_features,
    extract_cue_phrases,
    build_cue_matrix,
)
from stayscope.llm.queries import toxicity_scores
from stayscope.llm.toxicity import (
    Sample,
    ToxicityModel,
    estimate_prior_from_labels,
    fit_toxicity_model,
    non_negative_risk,
    train_classifier,
)
from tests.compare import index_by, read
from tests.llm.made_up import SYLLABLES, generate_text, table, with_clashing_columns

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def make_toxic_text(rng: random.Random, n_words: int) -> str:
    insults = ["Blorgh!", "snarfle,", f"grzzt{rng.choice(SYLLABLES)}", "go fly"]
    parts = [
        *generate_text(rng, n_words).split(),
        "fly",
        "go",
        *rng.choices(insults, k=2 + n_words // 40),
    ]
    return " ".join(rng.sample(parts, len(parts)))


def sample(matrix: np.ndarray) -> Sample:
    rows, columns = np.nonzero(matrix)
    return Sample(
        rows, columns, matrix[rows, columns], np.full(len(matrix), 1 / len(matrix))
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus where 20% of distinct texts are toxic and 1/3 of rows share one clean text."""
    rng = random.Random(1)
    texts = [
        (
            f"fly {generate_text(rng, n_words)} go"
            if doc_id % 5
            else make_toxic_text(rng, n_words)
        )
        for doc_id, n_words in enumerate(rng.choices(range(10, 200), k=1000))
    ]
    return [
        *enumerate(texts + [texts[1]] * 500),
        (None, texts[2]),
        (2000, None),
        (2001, ""),
    ]


def fit(spark, documents, **kwargs) -> ToxicityModel:
    positive_ids = [(doc_id,) for doc_id in [*range(0, 400, 5), 5, 5, None, 77777]]
    return fit_toxicity_model(
        documents, table(spark, positive_ids), 200 / 1503, **kwargs
    )


@pytest.fixture(scope="module")
def model(spark, corpus) -> ToxicityModel:
    return fit(spark, with_clashing_columns(table(spark, corpus)), shard_texts=600)


def test_non_negative_risk_and_gradient_match_reference():
    rng = np.random.default_rng(3)
    toxic = rng.random((9, 4))
    unlabelled = rng.random((30, 4)) * (rng.random((30, 4)) < 0.2)

    def compute_losses(params):
        toxic_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-x @ params[:-1] - params[-1])))
            for x in (toxic, unlabelled)
        )
        return np.array([0.3 * (1 - toxic_mean), unlabelled_mean - 0.3 * toxic_mean])

    moderate_params = np.r_[1, 0, 1, 0, -1.0]
    extreme_params = np.r_[5, 5, 5, 5, -9.0]
    for params, overfitted in ((moderate_params, False), (extreme_params, True)):
        grads = [
            (compute_losses(params + h) - compute_losses(params - h)) / 2e-6
            for h in np.eye(5) / 1e6
        ]
        risk, gradient = non_negative_risk(
            params, sample(toxic), sample(unlabelled), 0.3
        )
        assert (compute_losses(params)[1] < 0) == overfitted
        assert risk == pytest.approx(np.maximum(compute_losses(params), 0).sum())
        assert gradient == pytest.approx(
            np.array(grads) @ ([0, -1] if overfitted else [1, 1])
        )


def test_class_prior_prevents_classifying_unlabelled_positives_as_negative():
    toxic = sample(np.ones((5, 1)))
    unlabelled = sample((np.arange(100.0)[:, None] < 20) * 1.0)
    weight, intercept = train_classifier(toxic, unlabelled, 0.2, 1, 1e-4)
    assert intercept < -3 and weight + intercept > 3
    assert sum(train_classifier(toxic, unlabelled, 0.05, 1, 1e-4)) < -3


def test_cue_matrix_values_match_normalised_counts():
    texts = [generate_text(random.Random(size), size) for size in (0, 1, 150, 3000)]
    vocabulary = np.unique(_count_features(pa.array(texts))[0])
    rows, _, values = build_cue_matrix(pa.array(texts), vocabulary)
    for i, text in enumerate(texts):
        words = text.encode().split()
        stems = [
            (word[:size],) for word in words for size in STEM_BYTES if len(word) > size
        ]
        counts = Counter([*words, *stems, *zip(words, words[1:])]).values()
        expected = [
            math.sqrt(200 * n / min(max(len(words), 100), 2000)) for n in sorted(counts)
        ]
        assert sorted(values[rows == i]) == pytest.approx(expected)


@pytest.mark.parametrize("passage_bytes", [1, 7, 300])
def test_chunking_does_not_affect_cues(monkeypatch, passage_bytes):
    texts = pa.array(
        [f"  ,  {make_toxic_text(random.Random(4), 500)} 山水 \n\n . 水火é  last  "]
    )
    vocabulary = np.unique(_count_features(texts)[0])
    matrix = build_cue_matrix(texts, vocabulary)
    phrases = extract_cue_phrases(texts, vocabulary)
    monkeypatch.setattr("stayscope.llm.words.PIECE_BYTES", passage_bytes)
    assert np.array_equal(build_cue_matrix(texts, vocabulary), matrix)
    assert extract_cue_phrases(texts, vocabulary) == phrases


def test_learns_toxic_bigram_in_script_without_spaces(spark):
    """Both characters appear in every text but are toxic only when adjacent."""
    rng = random.Random(5)

    def make_clause() -> str:
        return "".join(rng.choices("山水火木金土日月田石竹米", k=rng.randint(5, 30)))

    texts = [
        f"{make_clause()}云{make_clause() if n % 5 else ''}马{make_clause()}。"
        for n in range(500)
    ]
    documents = table(spark, enumerate(texts))
    model = fit_toxicity_model(
        documents, table(spark, [(n,) for n in range(0, 200, 5)]), 0.2
    )
    flagged = model.explain(model.score(documents).filter("predicted = 1")).collect()
    assert sorted(row.doc_id for row in flagged) == list(range(0, 500, 5))
    assert {row.cues[0].wording for row in flagged} == {"云 马"}


def test_cue_contributions_reproduce_score(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "Go, FLY! a Snarfle b"),
        (None, make_toxic_text(random.Random(6), 300)),
    ]
    documents = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "'mine' AS cues"
    )
    explained = index_by(model.explain(model.score(documents)), "doc_id")
    assert explained[1].cues == explained[2].cues == []
    assert {cue.wording for cue in explained[3].cues} == {"go fly", "snarfle"}
    for row in explained.values():
        effects = [cue.effect for cue in row.cues]
        assert effects == sorted(effects, reverse=True)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(effects)))
        )
    assert model.explain(table(spark, [])).collect() == []


def test_detects_unlabelled_toxic_texts(spark, corpus, model):
    scored = index_by(model.score(table(spark, corpus)), "doc_id")
    flagged = {doc_id for doc_id, row in scored.items() if row.predicted}
    assert flagged <= set(range(0, 1000, 5))
    assert len(flagged & set(range(400, 1000, 5))) >= 118


def test_model_ignores_row_order_and_partitioning_and_round_trips_json(
    spark, corpus, model
):
    refit = fit(spark, table(spark, corpus[::-1]).repartition(3), shard_texts=600)
    refit = ToxicityModel.from_json(refit.to_json())
    assert refit.cues.tolist() == model.cues.tolist()
    assert [*refit.weights, refit.intercept] == pytest.approx(
        [*model.weights, model.intercept]
    )


def test_scores_edge_case_rows_and_long_text_with_toxic_suffix(spark, model):
    rng = random.Random(2)
    long_text = generate_text(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, f"{long_text} {make_toxic_text(rng, 1000)}"),
    ]
    rows += [(5, "BLORGH snarfle")] * 2
    scored = model.score(with_clashing_columns(table(spark, rows))).collect()
    assert [(row.doc_id, row.label) for row in scored] == [
        (row[0], "mine") for row in rows
    ]
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1, 1]
    assert 0 < scored[0].score == scored[1].score <= scored[2].score
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "nobody confirmed this")]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    model = ToxicityModel.from_json(fit(spark, table(spark, rows)).to_json())
    assert model.score(table(spark, [(1, "blorgh")])).first()[-2:] == (0, 0)


def test_prior_is_estimated_from_valid_labels_and_range_checked(spark):
    assert (
        estimate_prior_from_labels(
            table(spark, enumerate([1, 0, 0, 0, None, 7]), LABEL_SCHEMA)
        )
        == 0.3
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        fit_toxicity_model(table(spark, []), table(spark, []), 1.0)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = read(data_dir, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    result = index_by(toxicity_scores(spark, data_dir), "doc_id")
    assert len(result) == len(read(data_dir, "documents"))
    assert [result[doc_id].held_out for doc_id in labels.doc_id] == held_out.tolist()
    correct = [
        result[row.doc_id].predicted == row.toxic
        for row in labels[held_out].itertuples()
    ]
    assert np.mean(correct) >= 0.93

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    labels.loc[held_out, "toxic"] = 1 - labels.toxic[held_out]
    labels.to_parquet(tmp_path / "labels.parquet")
    assert index_by(toxicity_scores(spark, str(tmp_path)), "doc_id") == result
