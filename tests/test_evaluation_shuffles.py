"""Test that model evaluation shuffles by customer ID only once."""

from unittest.mock import patch

from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.splits import add_training_flag
from stayscope.plans.evaluation import evaluate_model
from tests import made_up

MEMBERSHIP_SCHEMA = "customer_id string, split string"


def test_customers_outside_test_split_are_flagged_for_training(spark):
    customers = spark.createDataFrame(zip([*"aabcd", None]), "customer_id string")
    memberships = [
        ("a", "test"),
        ("a", "test"),
        ("a", "train"),
        ("b", "Test"),
        ("c", None),
    ]
    flagged_df = add_training_flag(
        customers,
        spark.createDataFrame([*memberships, (None, "test")], MEMBERSHIP_SCHEMA),
    )
    expected = [
        (None, True),
        ("a", False),
        ("a", False),
        ("b", True),
        ("c", True),
        ("d", True),
    ]
    assert flagged_df.orderBy("customer_id").collect() == expected


def test_cross_validation_and_refit_share_one_shuffle(spark, tmp_path):
    records = made_up.generate_customers(200)
    features = made_up.features(spark, records)
    membership_df = spark.createDataFrame(
        [(r["customer_id"], "test") for r in records[:40]], MEMBERSHIP_SCHEMA
    )
    model = LogisticModel.from_table(
        made_up.table(spark, "model_terms", made_up.model_terms())
    )
    df_class = type(features)
    with patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as repartition_spy:
        report = evaluate_model(features, model, membership_df, str(tmp_path)).first()
    assert repartition_spy.call_count == 1
    assert report.test_customers == 40
