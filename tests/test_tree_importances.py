"""Test that trees fit on binned blocks match Spark ML's importances and scores on full vectors."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pytest import approx

from stayscope.modeling import trees
from stayscope.modeling.candidates import select_model_inputs, checkpoint_for_training
from stayscope.modeling.encoding import NO_FOLD, fit_encodings, with_feature_vector
from tests import made_up

USED_FEATURES = ("tenure_in_months", "monthly_charge", "contract", "married")


@pytest.mark.parametrize("name", ["tree", "boosted"])
def test_binned_trees_use_one_byte_per_term_and_match_spark_ml(
    spark, monkeypatch, name
):
    monkeypatch.setitem(trees.BOOSTING_SETTINGS, "maxIter", 15)
    train_df = checkpoint_for_training(
        select_model_inputs(made_up.features(spark, made_up.generate_customers(900)))
    )
    encoding = {
        t: n
        for t, n in fit_encodings(train_df)[NO_FOLD].items()
        if t.feature in USED_FEATURES
    }
    examples = trees.build_tree_examples(train_df, encoding)
    assert examples.blocks.selectExpr("sum(length(codes))").first()[0] == 900 * len(
        encoding
    )
    model = trees.TREE_LEARNERS[name](examples, encoding)

    dense_array_sql = f"array({', '.join(term.value() for term in encoding)})"
    scored_df = with_feature_vector(
        model.score(train_df), dense_array_sql, len(encoding), []
    )
    vectors_df = scored_df.selectExpr(
        "churn_flag AS label", "features", "probability AS own"
    )
    if name == "tree":
        reference_model = DecisionTreeRegressor(**trees.TREE_SETTINGS).fit(vectors_df)
    else:
        reference_model = GBTClassifier(**trees.BOOSTING_SETTINGS).fit(vectors_df)
    for row in reference_model.transform(vectors_df).collect():
        assert row.own == approx(
            row.prediction if name == "tree" else row.probability[1]
        )
    # Compare per feature: two categories can yield the same split, so either may get the importance.
    expected_importances = dict.fromkeys(USED_FEATURES, 0.0)
    for term, importance in zip(encoding, reference_model.featureImportances.toArray()):
        expected_importances[term.feature] += importance
    importances_df = model.importances(spark).groupBy("feature").sum("importance")
    assert dict(importances_df.collect()) == approx(expected_importances)
