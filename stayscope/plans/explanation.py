"""Global and per-customer explanations for a logistic model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from stayscope.checks import expect
from stayscope.functions.sql import literal, named_columns, total
from stayscope.modeling.contributions import Explainer
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.marginals import marginal_profiles
from stayscope.modeling.permutation import REPEATS, permutation_importance
from stayscope.modeling.splits import holdout_customers
from stayscope.operators.reshape import add_summary_columns
from stayscope.schema import PREDICTORS
from stayscope.sources.outputs import publish
from stayscope.storage import materialize, materialize_all

CAVEAT = "These tables show how the model reaches its scores, not what causes customers to leave."


def active_factors(explainer: Explainer, features: DataFrame) -> DataFrame:
    """Return each active customer's top three risk-increasing and top three risk-reducing factors."""
    return explainer.factors_each_way(features.filter("active_flag = 1")).select(
        "customer_id",
        "effect",
        "factor_rank",
        "feature",
        "contribution",
        "odds_multiplier",
        "predicted_probability",
    )


def export_explanations(
    features: DataFrame,
    model: LogisticModel,
    split_members: DataFrame,
    output_dir: str,
    holdout_model: LogisticModel | None = None,
) -> DataFrame:
    """Write the model's global and per-customer explanations, and return a worked example.

    The example is the highest-risk active customer. If ``model`` was fitted on data that includes
    the test set of ``split_members``, pass one fitted without it as ``holdout_model`` for an
    unbiased permutation importance.
    """
    explainer = Explainer.fit(model, features)
    # Evaluating the probability column also verifies it against the row's contributions.
    expect(
        explainer.contributions(features, verify=True),
        "the explanations",
        {
            "probabilities lie within 0..1": "every(predicted_probability BETWEEN 0 AND 1)"
        },
    )
    holdout_model = holdout_model or model
    required_cols = {
        "customer_id",
        "churn_flag",
        *PREDICTORS,
        *model.features,
        *holdout_model.features,
    }
    inputs = features.select(
        *(column for column in features.columns if column in required_cols)
    )
    holdout = materialize(holdout_customers(inputs, split_members))
    example, importance, profiles = materialize_all(
        features,
        lambda df: explainer.explain_riskiest(df.filter("active_flag = 1")),
        lambda _: permutation_importance(holdout_model, holdout),
        lambda _: marginal_profiles(model, holdout),
    )
    metadata = add_summary_columns(
        features.select(
            *named_columns(
                background_customers="count(*)",
                explained_customers=total("active_flag"),
                permutation_repeats=literal(REPEATS),
                caveat=literal(CAVEAT),
            )
        ),
        example.select(
            *named_columns(
                background_probability="max(background_probability)",
                example_customer_id="max(customer_id)",
                example_probability="max(predicted_probability)",
            )
        ),
    )
    spark = features.sparkSession
    numeric_grid_value = expr("try_cast(grid_value AS double)")
    publish(
        output_dir,
        parquet={"active_customer_factors": active_factors(explainer, features)},
        csv={
            "coefficients": model.importances(spark).orderBy("importance_rank"),
            "background": explainer.background_table(spark).orderBy("strength_rank"),
            "permutation_importance": importance.orderBy(desc("importance_mean")),
            "marginal_profiles": profiles.orderBy(
                "feature", numeric_grid_value, "grid_value"
            ),
            "example": example,
        },
        json={"metadata": metadata},
    )
    return example
