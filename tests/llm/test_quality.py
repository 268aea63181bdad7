"""Tests for text statistics and the rule ensemble."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from stayscope.llm.quality import (
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
    parse_tree_paths,
)
from stayscope.llm.queries import quality_model, quality_scores
from stayscope.llm.text_statistics import text_statistics
from stayscope.sources.tables import read_table
from tests.llm.made_up import generate_text, table, with_clashing_columns

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_predicts_held_out_labels(spark, data_dir):
    scores = quality_scores(spark, data_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scores.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in [(0, 0.8), (1, 0.97)]:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_text_statistics_match_expected_values(spark):
    documents = table(spark, enumerate(["go go go go\nAB1! #é.", None, " \n "]))
    actual, *blank_rows = (
        documents.select(text_statistics(col("text")).alias("s"))
        .select("s.*")
        .collect()
    )
    assert actual.asDict() == pytest.approx(
        {
            "words": 6,
            "mean_word_length": 16 / 6,
            "words_per_line": 3,
            "short_word_share": 4 / 6,
            "distinct_word_share": 3 / 6,
            "top_word_share": 4 / 6,
            "stutter_share": 3 / 6,
            "repeated_trigram_share": 1 / 4,
            "upper_share": 2 / 16,
            "digit_share": 1 / 16,
            "punctuation_share": 1 / 16,
            "exclamation_share": 1 / 16,
            "symbol_share": 1 / 16,
        }
    )
    assert {value for row in blank_rows for value in row} == {0}


def test_each_tree_path_becomes_one_simplified_rule():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 0.5
    Else (feature 0 > 9.5)
     Predict: 1.0
"""
    assert parse_tree_paths(debug_string * 2) == [
        "statistics.words <= 1.0E-4D",
        "statistics.words <= 9.5D",
        "statistics.words > 9.5D",
        "statistics.words <= 9.5D AND statistics.words > 1.0E-4D",
    ]


def test_lasso_solution_is_sparse_and_meets_optimality_conditions():
    rng = np.random.default_rng(22)
    features = rng.random((600, 40)) < 0.3
    counts = rng.integers(1, 9, 600)
    labels = (features[:, 0] | features[:, 1]) ^ (rng.random(600) < 0.05)
    intercept, weights = fit_lasso_logistic(features, labels, counts, penalty=0.01)
    residuals = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        * counts
        / counts.sum()
    )
    gradient = residuals @ features
    active = weights != 0
    assert abs(residuals.sum()) < 1e-5 and active[:2].all() and active.sum() < 10
    assert gradient[active] == pytest.approx(-0.01 * np.sign(weights[active]), abs=1e-5)
    assert (np.abs(gradient[~active]) < 0.01 + 1e-5).all()


def test_ensemble_scores_edge_cases_and_round_trips_through_json(spark):
    model = RuleEnsemble(
        1.0, {"statistics.words <= 0": -3.0, "statistics.symbol_share > 0.5": -900.0}
    )
    assert RuleEnsemble.from_json(model.to_json()) == model
    texts = [None, "", "fine", "fine", "fine " * 20_000 + "### " * 200_000]
    scored_df = model.score(
        with_clashing_columns(table(spark, [(None, text) for text in texts]))
    )
    assert scored_df.select("score", "predicted", "id").collect() == [
        *[(pytest.approx(1 / (1 + math.exp(2))), 0, "mine")] * 2,
        *[(pytest.approx(1 / (1 + math.exp(-1))), 1, "mine")] * 2,
        (0.0, 0, "mine"),
    ]


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in range(120)]
    rows = [(doc_id, text if doc_id % 3 else text.upper()) for doc_id, text in rows]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)]
    model = fit_rule_ensemble(
        table(spark, rows), table(spark, labels, LABEL_SCHEMA), 80, trees=4, depth=1
    )
    dirty_input_model = fit_rule_ensemble(
        with_clashing_columns(
            table(spark, [(None, "x"), *rows[::-1], *rows]).repartition(3)
        ),
        table(
            spark,
            [*labels, *labels, (None, 1), (4, None), (5, 7), (999, 0)],
            LABEL_SCHEMA,
        ),
        max_examples=80,
        trees=4,
        depth=1,
    )
    assert model.rules and dirty_input_model.rules == pytest.approx(model.rules)
    assert (
        model.score(table(spark, rows)).select("doc_id", "predicted").collect()
        == labels
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents = table(spark, [(1, "a"), (2, None)])
    model = fit_rule_ensemble(documents, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(documents).collect()] == pytest.approx(
        [score] * 2
    )
    assert model.score(table(spark, [])).collect() == []


def test_quality_scores_match_python_reference_and_ignore_held_out_labels(
    spark, small_dir, tmp_path
):
    documents, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    model = quality_model(spark, small_dir)

    def evaluate_rule(rule, statistics):
        conditions = re.findall(r"statistics\.(\w+) (<=|>) (\S+)D", rule)
        return all(
            (statistics[name] > float(threshold)) == (op == ">")
            for name, op, threshold in conditions
        )

    expected = {}
    for doc_id, statistics in documents.select(
        "doc_id", text_statistics(col("text"))
    ).collect():
        margin = sum(
            weight
            for rule, weight in model.rules.items()
            if evaluate_rule(rule, statistics)
        )
        expected[doc_id] = 1 / (1 + math.exp(-model.intercept - margin))
    scores = quality_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert model.rules and dict(scores.collect()) == pytest.approx(expected, abs=1e-4)
