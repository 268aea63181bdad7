"""Tests for scoring with a saved model, feature contributions and permutation importance."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.modeling import encoding
from stayscope.modeling.contributions import Explainer
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.permutation import RandomPermutation, permutation_importance
from stayscope.plans.explanation import export_explanations
from stayscope.queries import explanations, inputs
from stayscope.schema import PREDICTORS
from tests import brute_force, made_up
from tests.compare import assert_rows, index_by, read_published
from tests.made_up import customer


@pytest.fixture(scope="module")
def model(spark):
    return LogisticModel.from_table(
        made_up.table(spark, "model_terms", made_up.model_terms())
    )


@pytest.fixture(scope="module")
def customers(spark):
    return made_up.features(spark, made_up.generate_customers(240))


def test_scoring_imputes_nulls_and_requires_predictor_columns(spark, model):
    null_features = made_up.table(spark, "subscribers", [{"customer_id": "blank"}])
    terms = made_up.model_terms()
    log_odds = sum(
        (fill - center) / scale * weight for *_, fill, center, scale, weight in terms
    )
    assert model.score(null_features).first().probability == approx(
        brute_force.sigmoid(log_odds)
    )
    with pytest.raises(DataCheckError, match="contract"):
        model.score(null_features.drop("contract"))


def test_explains_scores_saturated_by_extreme_values(spark, model, customers):
    outliers = made_up.features(
        spark, [customer(monthly_charge=x) for x in (-1e9, 1e9)]
    )
    factors = Explainer.fit(model, customers).strongest_factors(outliers, 1)
    assert_rows(
        factors.select("feature", "effect", "predicted_probability"),
        [("monthly_charge", "lowers", 0.0), ("monthly_charge", "raises", 1.0)],
    )


def test_rejects_model_table_without_intercept(spark):
    terms = made_up.table(spark, "model_terms", made_up.model_terms())
    with pytest.raises(DataCheckError, match="intercept"):
        LogisticModel.from_table(terms.filter("kind <> 'intercept'"))


def test_explainer_handles_outlier_in_background_data(spark, model, customers):
    all_customers = customers.union(
        made_up.features(spark, [customer(monthly_charge=1e12)])
    )
    explainer = Explainer.fit(model, all_customers)
    assert len(explainer.strongest_factors(all_customers).collect()) == 8 * 241
    assert (
        len(
            {
                row.customer_id
                for row in explainer.factors_each_way(all_customers).collect()
            }
        )
        == 241
    )
    assert explainer.contact_reasons(all_customers).collect()


def test_saturated_scores_are_ranked_as_ties(spark, model):
    charges = {"a": 9000.0, "b": 8000.0, "c": 7000.0, "d": 60.0, "e": 50.0}
    records = [
        customer(
            customer_id,
            monthly_charge=charge,
            **made_up.CHURNED_FIELDS if customer_id in "ad" else {},
        )
        for customer_id, charge in charges.items()
    ]
    result = permutation_importance(model, made_up.features(spark, records), repeats=1)
    assert result.first().baseline_pr_auc == approx((1 / 3 + 2 / 4) / 2)


def test_customers_identical_to_background_have_no_factors(spark, model):
    identical_customers = made_up.features(
        spark, [customer(str(n), monthly_charge=0.1) for n in range(999)]
    )
    assert (
        Explainer.fit(model, identical_customers)
        .factors_each_way(identical_customers)
        .count()
        == 0
    )


def test_equal_contributions_are_ranked_by_name(spark):
    feature_names = ["streaming_tv", "married", "online_backup", "multiple_lines"]
    terms = {
        encoding.Term(name, "level", name, "Yes", 0, 0, 1): 1.0
        for name in feature_names
    }
    all_yes_customer = customer("all", **dict.fromkeys(feature_names, "Yes"))
    features = made_up.features(spark, [all_yes_customer, customer("no")])
    factors = Explainer.fit(LogisticModel(0.0, terms), features).factors_each_way(
        features
    )
    assert_rows(
        factors.select("customer_id", "effect", "factor_rank", "feature"),
        [
            (*id_and_effect, rank, name)
            for id_and_effect in (("all", "raises"), ("no", "lowers"))
            for rank, name in enumerate(sorted(feature_names)[:3], start=1)
        ],
    )


def test_explain_customer_requires_exactly_one_match(model, customers):
    explainer = Explainer.fit(model, customers)
    customer_id = customers.first().customer_id
    factors = index_by(
        explainer.explain_customer(customers, customer_id, count=2), "factor_rank"
    )
    magnitudes = [abs(factors[rank].contribution) for rank in (1, 2, 3, 4)]
    assert magnitudes == sorted(magnitudes, reverse=True)
    assert (
        sorted(row.effect for row in factors.values())
        == ["lowers"] * 2 + ["raises"] * 2
    )
    with pytest.raises(DataCheckError, match="0 customers"):
        explainer.explain_customer(customers, "stranger")
    with pytest.raises(DataCheckError, match="2 customers"):
        explainer.explain_customer(customers.union(customers), customer_id)


def test_export_writes_nothing_when_additivity_check_fails(
    spark, model, customers, tmp_path
):
    term = replace(next(iter(model.terms_of("monthly_charge"))), feature="age")
    model_with_extra_feature = LogisticModel(
        model.intercept, {**model.coefficients, term: 1.0}
    )
    membership_df = made_up.table(spark, "split_members", [])
    with pytest.raises(SparkRuntimeException, match="do not add up"):
        export_explanations(
            customers, model_with_extra_feature, membership_df, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_permutation_importance_matches_in_memory_reference(model, customers):
    rows = np.array(
        customers.selectExpr("churn_flag", *map(model.effect, PREDICTORS)).collect()
    )
    labels, effects = rows[:, 0], rows[:, 1:]
    baseline = brute_force.average_precision(labels, effects.sum(axis=1))
    results = index_by(permutation_importance(model, customers), "feature")
    rng = np.random.default_rng(0)
    for feature_index, feature in enumerate(PREDICTORS):
        score_drops, shuffled = [], effects.copy()
        for _ in range(300):
            shuffled[:, feature_index] = rng.permutation(effects[:, feature_index])
            score_drops.append(
                baseline - brute_force.average_precision(labels, shuffled.sum(axis=1))
            )
        row = results[feature]
        expected_std = np.std(score_drops)
        assert row.baseline_pr_auc == approx(baseline)
        assert abs(row.importance_mean - np.mean(score_drops)) <= 1.2 * expected_std
        assert expected_std / 3 <= row.importance_std <= 3 * expected_std
        assert row.ci_upper - row.ci_lower == approx(2 * 1.96 * row.importance_std)
    assert results["total_refunds"][2:5] == (0, 0, 0)

    batched_results = permutation_importance(
        model, customers.repartition(3), block_rows=50, band_rows=60, pass_rows=3000
    )
    assert_rows(batched_results, results.values())


def test_random_permutations_are_valid_and_uniform():
    for size in (1, 256, 257, 10_000):
        assert sorted(RandomPermutation(size, 42, 0)(np.arange(size))) == [*range(size)]
    permutation_counts = Counter(
        tuple(RandomPermutation(3, 42, repeat)(np.arange(3))) for repeat in range(300)
    )
    assert len(permutation_counts) == 6 and max(permutation_counts.values()) < 75
    permuted = RandomPermutation(10_000, 42, 1)(np.arange(10_000))
    assert (
        abs(
            np.corrcoef([permuted, np.roll(permuted, 1), np.arange(10_000)])[0, 1:]
        ).max()
        < 0.03
    )


@pytest.mark.parametrize("who", ["churn_flag = 0", "false"])
def test_permutation_importance_is_empty_without_churners(model, customers, who):
    assert (
        permutation_importance(model, customers.filter(who), repeats=2).collect() == []
    )


def test_explanation_export_writes_all_tables(spark, small_dir, tmp_path):
    example = explanations.explanation_export(spark, small_dir, str(tmp_path)).collect()
    active_count = inputs.features(spark, small_dir).filter("active_flag = 1").count()
    factors = read_published(tmp_path, "active_customer_factors")
    assert factors.customer_id.nunique() == active_count
    assert (
        read_published(tmp_path, "metadata").example_customer_id[0]
        == example[0].customer_id
    )
    assert example[0].predicted_probability == factors.predicted_probability.max()
    assert_rows(
        explanations.permutation_importance(spark, small_dir),
        read_published(tmp_path, "permutation_importance").itertuples(index=False),
    )
    for name in ("coefficients", "background", "marginal_profiles", "example"):
        assert len(read_published(tmp_path, name)) >= 12
