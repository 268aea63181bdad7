"""Test that a single holdout join and dictionary-encoded shuffles leave explanations unchanged."""

from unittest.mock import Mock

import pytest

from stayscope.modeling import permutation, splits
from stayscope.modeling.logistic import LogisticModel
from stayscope.plans import explanation
from tests import made_up
from tests.compare import assert_rows, read_published

MEMBERSHIP_SCHEMA = "customer_id string, split string"


@pytest.mark.parametrize("words", [1, splits.SIEVE_WORDS])
def test_holdout_is_exact_regardless_of_prefilter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(splits, "SIEVE_WORDS", words)
    ids = [*map(str, range(500)), "0", None]
    memberships = [(key, "test") for key in [*ids[:300], "0", "stranger", None]] + [
        ("400", "train")
    ]
    holdout = splits.holdout_customers(
        spark.createDataFrame(zip(ids), "customer_id string"),
        spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA),
    )
    assert sorted(holdout.collect()) == sorted(zip([*ids[:300], "0"]))


def test_single_join_and_dictionary_encoding_preserve_importances(
    spark, monkeypatch, tmp_path
):
    records = made_up.generate_customers(240)
    features = made_up.features(spark, records)
    membership_df = spark.createDataFrame(
        [(r["customer_id"], "test") for r in records[::2]], MEMBERSHIP_SCHEMA
    )
    model = LogisticModel.from_table(
        made_up.table(spark, "model_terms", made_up.model_terms())
    )
    holdout_spy = Mock(wraps=splits.holdout_customers)
    codebooks_spy = Mock(wraps=permutation._code_books)
    monkeypatch.setattr(explanation, "holdout_customers", holdout_spy)
    monkeypatch.setattr(permutation, "_code_books", codebooks_spy)
    explanation.export_explanations(features, model, membership_df, str(tmp_path))
    assert holdout_spy.call_count == 1
    batch = permutation._PermutationBatch(
        120, 120, 0, [0], codebooks_spy(*codebooks_spy.call_args.args), 0.0
    )
    assert batch._card.itemsize <= 21

    monkeypatch.setattr(permutation, "MAX_CODES", 0)
    assert_rows(
        permutation.permutation_importance(
            model, splits.holdout_customers(features, membership_df)
        ),
        read_published(tmp_path, "permutation_importance").itertuples(index=False),
    )
