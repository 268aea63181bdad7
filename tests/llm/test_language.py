"""Tests for language identification."""

import math
import pickle
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from stayscope.llm import language
from stayscope.llm.frames import SelfContainedModel
from stayscope.llm.language import (
    NGrams,
    fit_language_model,
    load_language_model,
    save_language_model,
)
from stayscope.llm.queries import language_predictions
from stayscope.sources.tables import read_table
from tests.llm.made_up import generate_text, table, with_clashing_columns


def ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[pos : pos + size]
        for size in (1, 2, 3)
        for pos in range(len(padded) - size + 1)
    ]


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions = language_predictions(spark, data_dir)
    assert predictions.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = predictions.join(
        read_table(spark, data_dir, "documents").drop("text"), "doc_id"
    ).collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        0.2 < len(is_correct) / len(rows) < 0.3
        and sum(is_correct) / len(is_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def fit_naive_bayes(examples, bits):
    """Fit naive Bayes on unhashed n-grams; return a function from text to (language, posterior)."""
    ngram_counts = defaultdict(Counter)
    doc_counts = Counter(lang for _, lang in examples)
    for text, lang in examples:
        ngram_counts[lang].update(ngrams(text))

    def predict(text):
        log_joint, text_ngrams = {}, Counter(ngrams(text))
        for lang in sorted(doc_counts):
            total = ngram_counts[lang].total() + 0.5 * 2**bits
            log_likelihoods = (
                n * math.log((ngram_counts[lang][gram] + 0.5) / total)
                for gram, n in text_ngrams.items()
            )
            log_joint[lang] = math.log(doc_counts[lang]) + sum(log_likelihoods)
        best = max(log_joint, key=log_joint.get)
        return best, 1 / sum(
            math.exp(value - log_joint[best]) for value in log_joint.values()
        )

    return predict


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 4)
    monkeypatch.setattr(language, "CELLS_AT_ONCE", 5)
    examples = [("abab ba", "x"), ("Abba", "x"), ("bcb 😀c", "y")]
    model = fit_language_model(
        table(spark, [(0, *row) for row in examples]), NGrams(bits=20)
    )
    texts = ["ab cb", "c", "zzz", "😀 bab", "abba cbc baba"]
    for row in model.predict(table(spark, enumerate(texts))).collect():
        expected, score = fit_naive_bayes(examples, 20)(row.text)
        assert (row.lang_pred, row.score) == (expected, pytest.approx(score, rel=1e-4))


def test_report_matches_naive_bayes_without_label_leakage(spark, small_dir, tmp_path):
    documents = read_table(spark, small_dir, "documents")
    rows = documents.collect()
    held_out_ids = [
        row.doc_id for row in rows if zlib.crc32(b"%d" % row.doc_id) % 4 == 2
    ]
    relabelled = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(col("lang"))
    documents.withColumn("lang", relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predict = fit_naive_bayes(
        [(row.text, row.lang) for row in rows if row.doc_id not in held_out_ids], 17
    )
    predictions_by_id = {
        row.doc_id: row for row in language_predictions(spark, str(tmp_path)).collect()
    }
    for row in rows:
        lang, score = (
            predict(row.text) if any(map(str.isalpha, row.text)) else ("und", 0)
        )
        expected = (row.doc_id in held_out_ids, lang, pytest.approx(score, abs=0.05))
        assert predictions_by_id[row.doc_id][1:] == expected


def test_predict_handles_edge_cases_ties_and_long_texts(spark):
    rng = random.Random(2)
    latin = generate_text(rng, 300)
    greek = generate_text(rng, 300, ["αλ", "φο", "μη"])
    examples = [
        (1, latin, "b"),
        (2, latin, "a"),
        (3, greek, "el"),
        (4, greek),
        (5, None, "none"),
    ]
    model = fit_language_model(with_clashing_columns(table(spark, examples)))
    assert model.languages == ["a", "b", "el"]

    texts = [None, "", "12 + 3 😀", latin, latin, latin * 30 + greek * 300]
    predictions = model.predict(
        with_clashing_columns(table(spark, [(None, text) for text in texts]))
    )
    assert predictions.select("lang_pred", "score", "id").collect() == [
        *[("und", 0.0, "mine")] * 3,
        *[("a", 0.5, "mine")] * 2,
        ("el", 1.0, "mine"),
    ]


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(table(spark, []))
    assert model.predict(table(spark, [(1, "word")])).first().lang_pred == "und"
    assert model.predict(table(spark, [])).collect() == []


def test_many_rare_labels_do_not_affect_other_languages(spark):
    rng = random.Random(33)
    base_rows = [
        (0, generate_text(rng, 200), "a"),
        (0, generate_text(rng, 200, ["αλ", "φο", "μη"]), "b"),
    ]
    rare_rows = [(0, chr(0x4E00 + n) * 9, f"stray{n}") for n in range(10_000)]
    base_model, full_model = (
        fit_language_model(table(spark, rows))
        for rows in (base_rows, base_rows + rare_rows)
    )
    assert full_model.ngrams == NGrams() and len(full_model.languages) == 10_002
    assert full_model.by_language().slice(0, 2).equals(base_model.by_language())
    predictions = full_model.predict(
        table(spark, base_rows + rare_rows[::20])
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="fewer hash bits"):
        fit_language_model(table(spark, [(1, "ka lo mi ren tu", "kl")]))


def test_broadcast_model_loads_without_package_installed(spark):
    model = fit_language_model(table(spark, [(1, "ka", "x")]), NGrams(bits=1))
    script = "import pickle, sys; sys.modules['stayscope'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(SelfContainedModel(model)),
        check=True,
    )


def test_flushing_partial_counts_produces_same_model(spark, monkeypatch):
    rng = random.Random(32)
    documents = table(
        spark, [(n, generate_text(rng, 20), f"l{n % 5}") for n in range(60)]
    ).coalesce(1)
    base_model = fit_language_model(documents, NGrams(bits=10))
    monkeypatch.setattr(language, "COUNT_BYTES", 20_000)
    early_flush_model = fit_language_model(documents, NGrams(bits=10))
    assert early_flush_model.by_language().equals(base_model.by_language())


@pytest.mark.parametrize(
    "examples", [[], [(1, "ka lo mi", "kl"), (2, "ren tu vas", "rt")]]
)
def test_save_and_load_preserves_predictions(spark, tmp_path, examples):
    fitted = fit_language_model(table(spark, examples), NGrams(longest=2, bits=12))
    save_language_model(spark, fitted, str(tmp_path / "model"))
    loaded = load_language_model(spark, str(tmp_path / "model"))
    documents = table(spark, enumerate(["lo ka", "tu vas", "mi tu", None]))
    assert loaded.predict(documents).collect() == fitted.predict(documents).collect()
