"""Queries that score customers with the deployed model and explain its predictions."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.modeling import marginals, permutation
from stayscope.modeling.contributions import Explainer
from stayscope.modeling.splits import holdout_customers
from stayscope.plans.evaluation import score_records
from stayscope.plans.explanation import active_factors, export_explanations
from stayscope.queries import inputs
from stayscope.schema import PREDICTORS
from stayscope.sources.tables import read_table
from stayscope.storage import new_scratch_path


def _fit_explainer(spark: SparkSession, data_dir: str) -> Explainer:
    return Explainer.fit(
        inputs.load_saved_model(spark, data_dir), inputs.subscribers(spark, data_dir)
    )


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = inputs.load_unfilled_features(spark, data_dir)
    return holdout_customers(features_df, inputs.load_split_members(spark, data_dir))


def saved_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each customer's log-odds, churn probability and high-risk flag."""
    model = inputs.load_saved_model(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "scoring")
    scores_df = score_records(model, inputs.subscribers(spark, data_dir), output_path)
    return scores_df.withColumnRenamed(
        "predicted_churn_probability", "predicted_probability"
    )


def explanation_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model terms with the portfolio means used as the explanation baseline."""
    return _fit_explainer(spark, data_dir).background_table(spark)


def local_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each customer's score exactly into one log-odds contribution per predictor."""
    customers_df = inputs.subscribers(spark, data_dir).select(
        "customer_id", *PREDICTORS
    )
    return (
        _fit_explainer(spark, data_dir)
        .contributions(customers_df, verify=True)
        .drop(*PREDICTORS)
    )


def active_customer_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing and risk-decreasing factors per active customer."""
    features_df = inputs.load_unfilled_features(spark, data_dir)
    return active_factors(_fit_explainer(spark, data_dir), features_df)


def explain_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and top eight contributing factors for each scoring request."""
    requests_df = read_table(spark, data_dir, "score_requests").select(
        "request_id", *PREDICTORS
    )
    factors_df = _fit_explainer(spark, data_dir).strongest_factors(
        requests_df.distinct()
    )
    return factors_df.select(
        "request_id",
        "factor_rank",
        "feature",
        "contribution",
        "effect",
        "predicted_probability",
    )


def campaign_contact_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers' top risk factors by intervention."""
    features_df = inputs.load_unfilled_features(spark, data_dir)
    return _fit_explainer(spark, data_dir).contact_reasons(features_df)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in holdout average precision when each predictor is permuted."""
    model = inputs.load_saved_model(spark, data_dir)
    return permutation.permutation_importance(model, _load_holdout(spark, data_dir))


def marginal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence: mean holdout risk as one predictor varies over a grid."""
    model = inputs.load_saved_model(spark, data_dir)
    return marginals.marginal_profiles(model, _load_holdout(spark, data_dir))


def explanation_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all explanations and return the one for the highest-risk active customer."""
    return export_explanations(
        inputs.load_unfilled_features(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
        inputs.load_split_members(spark, data_dir),
        output_dir or new_scratch_path(spark, "explanations"),
    )
