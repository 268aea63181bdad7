"""Tests for data splits, model training and evaluation, using a dense solver as the reference."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.modeling import candidates, logistic, trees
from stayscope.modeling.candidates import (
    fit_model,
    load_model,
    select_model_inputs,
    prepare_fits,
)
from stayscope.modeling.contributions import Explainer
from stayscope.modeling.encoding import NO_FOLD, fit_encodings, fit_terms
from stayscope.modeling.splits import assign_split, holdout_customers
from stayscope.plans import evaluation
from stayscope.plans.evaluation import evaluate_model
from stayscope.queries import inputs
from stayscope.schema import PREDICTORS
from stayscope.storage import materialize
from tests import made_up
from tests.brute_force import compute_reference_scores, outcomes, roc_auc
from tests.compare import assert_rows, index_by, read
from tests.made_up import customer


def _load_train_test_split(input_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and test customers according to the stored split."""
    customers = read(input_dir, "subscribers")
    members = read(input_dir, "split_members")
    is_test = customers.customer_id.isin(members.customer_id[members.split == "test"])
    return customers[~is_test], customers[is_test]


def _assert_stratified_folds(df: pd.DataFrame, label_col: str) -> None:
    for _, group in df.groupby(label_col):
        fold_sizes = group.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_split_depends_on_seed_but_not_partitioning(spark):
    customers_df = spark.range(503).selectExpr(
        "string(id) AS customer_id", "int(id < 99) churn_flag"
    )
    split = index_by(assign_split(customers_df), "customer_id")
    assert index_by(assign_split(customers_df.repartition(5)), "customer_id") == split
    assert index_by(assign_split(customers_df, seed=43), "customer_id") != split


def test_encodes_binary_constant_and_all_null_predictors(spark):
    constant_fields = {"total_refunds": None, "contract": None, "monthly_charge": 0.1}
    records = [
        customer(married="Yes", tenure_in_months=1, **constant_fields),
        customer(married="No", tenure_in_months=5, **constant_fields),
        customer(married=None, tenure_in_months=None, **constant_fields),
    ]
    terms_df = fit_terms(made_up.features(spark, records)).drop(
        "held_out", "term", "kind"
    )
    assert_rows(
        terms_df.where(
            f"feature IN {('married', 'tenure_in_months', 'offer', *constant_fields)}"
        ),
        [
            ("married", "Yes", 0.0, 0.0, 1.0),
            ("offer", "No Offer", 1.0, 0.0, 1.0),
            ("tenure_in_months", "", 3.0, 3.0, np.std([1, 3, 5])),
            ("monthly_charge", "", 0.1, 0.1, 1.0),
            ("total_refunds", "", 0.0, 0.0, 1.0),
        ],
    )


def test_fits_predictor_with_hundreds_of_rare_categories(spark):
    records = made_up.generate_customers(600)
    for i, record in enumerate(records[::2]):
        record["payment_method"] = f"Voucher {i}"
    features_df = made_up.features(spark, records)
    customers = pd.DataFrame(records)
    scores = index_by(
        fit_model("logistic", features_df).score(features_df), "customer_id"
    )
    probabilities = np.array([scores[key].probability for key in customers.customer_id])
    assert (
        abs(probabilities - compute_reference_scores(customers, customers)).mean()
        < 0.001
    )


@pytest.mark.parametrize("name", ["logistic", "tree"])
def test_fit_reload_score_and_explain_with_high_cardinality_predictor(
    spark, tmp_path, name
):
    base_df = made_up.features(spark, made_up.generate_customers(500))
    voucher_expr = "concat('It\\'s \\\\ \"$é\" ', customer_id, copy)"
    features_df = base_df.selectExpr(
        "*", "explode(sequence(1, 30)) AS copy"
    ).selectExpr(
        "* EXCEPT (customer_id, payment_method)",
        f"if(copy <= 26, {voucher_expr}, payment_method) AS payment_method",
        "concat(customer_id, copy) AS customer_id",
    )
    fit_model(name, features_df).save(spark, f"{tmp_path}/model")
    model = load_model(spark, f"{tmp_path}/model")
    scored = (
        model.score(features_df)
        .select("payment_method", "churn_flag", "probability")
        .toPandas()
    )
    residuals = scored.churn_flag - scored.probability
    assert abs(residuals.mean()) < 1e-3
    if name == "logistic":
        # At the optimum, each category's coefficient equals the sum of its customers' residuals.
        weights = {
            term.level: weight
            for term, weight in model.terms_of("payment_method").items()
        }
        assert len(weights) == 13_003
        assert (
            abs(
                residuals.groupby(scored.payment_method).sum() - pd.Series(weights)
            ).max()
            < 0.2
        )
        contributions_df = Explainer.fit(model, features_df).contributions(
            features_df, verify=True
        )
        means = contributions_df.selectExpr(
            "avg(c_payment_method)", "avg(predicted_probability)"
        ).first()
        assert means == approx((0, scored.probability.mean()), abs=1e-9)


@pytest.mark.parametrize("name", ["logistic", "tree", "forest", "boosted"])
def test_each_model_fits_on_multiple_partitions_with_many_categories(
    spark, monkeypatch, name
):
    monkeypatch.setitem(trees.FOREST_SETTINGS, "numTrees", 16)
    monkeypatch.setitem(trees.BOOSTING_SETTINGS, "maxIter", 8)
    records = [
        record
        | {
            "offer": f"Deal {n % 12}",
            "churn_label": "Yes" if n % 12 in (7, 9) else "No",
        }
        for n, record in enumerate(made_up.generate_customers(600))
    ]
    train_df = materialize(
        select_model_inputs(made_up.features(spark, records)).repartition(4)
    )
    model = prepare_fits([name], train_df, fit_encodings(train_df)[NO_FOLD])[name]()
    scored = model.score(train_df).toPandas()
    assert roc_auc(scored.churn_flag, scored.probability) > 0.99
    top_levels_df = (
        model.importances(spark).where("importance_rank <= 2").select("level")
    )
    assert_rows(top_levels_df, [("Deal 7",), ("Deal 9",)])


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(DataCheckError, match="did not converge"):
        fit_model("logistic", made_up.features(spark, made_up.generate_customers(200)))


def test_tree_leaf_probability_equals_training_churn_rate(spark, awkward_dir):
    features_df = inputs.features(spark, awkward_dir)
    model = fit_model("tree", features_df)
    leaves = model.score(features_df).toPandas().groupby("probability").churn_flag
    assert 1 < leaves.ngroups <= 64 and leaves.size().min() >= 25
    assert leaves.mean().to_numpy() == approx(leaves.mean().index.to_numpy())
    edge_cases_df = made_up.features(
        spark, [customer(**dict.fromkeys(PREDICTORS)), customer(contract="?")]
    )
    assert all(
        0 <= row.probability <= 1 for row in model.score(edge_cases_df).collect()
    )


def test_strict_evaluation_rejects_mismatched_split(spark, small_dir, tmp_path):
    features_df = inputs.features(spark, small_dir)
    model = inputs.load_saved_model(spark, small_dir)
    split_members_df = inputs.load_split_members(spark, small_dir)
    with pytest.raises(DataCheckError, match="the stored split"):
        evaluate_model(features_df, model, split_members_df, str(tmp_path), strict=True)


def test_evaluation_writes_nothing_when_final_check_fails(
    spark, small_dir, tmp_path, monkeypatch
):
    def fail_check(*_):
        raise DataCheckError("made-up failure")

    features_df = inputs.features(spark, small_dir)
    model = inputs.load_saved_model(spark, small_dir)
    monkeypatch.setattr(evaluation, "score_out_of_fold", lambda df, _: model.score(df))
    monkeypatch.setattr(evaluation, "fit_model", lambda *_: model)
    monkeypatch.setattr(evaluation, "expect", fail_check)
    with pytest.raises(DataCheckError, match="made-up"):
        evaluate_model(
            features_df,
            model,
            inputs.load_split_members(spark, small_dir),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
