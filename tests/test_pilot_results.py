"""Tests for pilot evaluation: SQL parity, a simulated treatment effect and invalid assignments."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.cli import main
from stayscope.operators.experiments import (
    pool_effects,
    estimate_stratum_effects,
    add_confidence_interval,
)
from stayscope.operators.reshape import create_constant_table
from stayscope.plans.pilot_results import evaluate_pilot
from stayscope.queries import campaigns, inputs
from stayscope.queries.campaigns_sql import build_lift_sql
from tests import made_up
from tests.compare import assert_matches_sql, read_published, read

ASSIGNMENT_SCHEMA = (
    "customer_id string, primary_intervention string, "
    "predicted_churn_probability double, arm string"
)


def test_default_pilot_lift_matches_sql(spark, data_dir, tmp_path):
    lift_df = campaigns.pilot_lift(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        lift_df, build_lift_sql(f"'{tmp_path}/assignment/*.parquet'"), data_dir
    )
    assert dict(lift_df.select("horizon_days", "matured").collect()) == {
        days: days == 30 for days in (30, 90, 180, 365)
    }


def test_lift_handles_equal_risks_missing_arms_and_horizon_boundary_updates(
    spark, eventful_dir, tmp_path
):
    ids = read(eventful_dir, "subscribers").customer_id
    arms = ["control", "treatment", "treatment"]
    rows = [(ids[n], "varied", n / 50, arms[n % 3]) for n in range(0, 20, 2)]
    rows += [(ids[n], "equal", 0.7, arms[n % 3]) for n in range(1, 20, 2)]
    rows += [("new", "untested", 0.5, "treatment")]
    create_constant_table(spark, rows, ASSIGNMENT_SCHEMA).write.parquet(
        f"{tmp_path}/assignment"
    )
    paths = [
        f"{tmp_path}/assignment",
        f"{eventful_dir}/subscriber_updates.parquet",
        str(tmp_path),
    ]
    main(["pilot-lift", *paths, "--start", "2024-10-01"])

    lift_df = spark.read.parquet(f"{tmp_path}/lift")
    assert_matches_sql(
        lift_df, build_lift_sql(f"'{tmp_path}/assignment/*.parquet'"), eventful_dir
    )
    assert read_published(tmp_path, "one_armed").values.tolist() == [
        ["untested", "treatment", 1]
    ]
    assert (
        read_published(tmp_path, "arms")
        .groupby("horizon_days")
        .customers.sum()
        .tolist()
        == [21] * 4
    )


def test_confidence_intervals_cover_true_effect_and_adjustment_reduces_variance(spark):
    """Simulate 400 trials with a true effect of 0.1, treating the high-risk stratum more often."""
    rng, size = np.random.default_rng(7), 200_000
    stratum = rng.integers(2, size=size)
    risk = 0.1 + 0.2 * stratum + 0.7 * rng.beta(0.3, 0.3, size)
    treated = rng.random(size) < 0.25 + 0.5 * stratum
    units = pd.DataFrame(
        {
            "trial": np.arange(size) % 400,
            "stratum": stratum,
            "treated": treated,
            "covariate": risk,
            "outcome": (rng.random(size) > risk - 0.1 * treated).astype(int),
        }
    )
    assert units.outcome[treated].mean() - units.outcome[~treated].mean() == approx(
        0, abs=0.01
    )

    effects_df = estimate_stratum_effects(
        spark.createDataFrame(units), ["trial", "stratum"]
    )
    trials = add_confidence_interval(pool_effects(effects_df, ["trial"])).toPandas()
    assert trials.adjusted_effect.mean() == approx(0.1, abs=0.005)
    assert 0.92 < ((trials.ci_lower < 0.1) & (trials.ci_upper > 0.1)).mean() < 0.98
    assert trials.adjusted_effect.std() < 0.9 * trials.effect.std()


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (("a", "call", 0.5, "treatment"), "ids are unique"),
        (("b", "call", 0.5, None), "arms are treatment or control"),
        (("b", "call", 55.0, "treatment"), "between 0 and 1"),
        (("b", "all", 0.5, "treatment"), "name of their own"),
    ],
)
def test_rejects_invalid_assignment(spark, eventful_dir, tmp_path, second, complaint):
    assignment_df = create_constant_table(
        spark, [("a", "call", 0.5, "control"), second], ASSIGNMENT_SCHEMA
    )
    with pytest.raises(DataCheckError, match=complaint):
        evaluate_pilot(
            assignment_df, inputs.updates(spark, eventful_dir), date.min, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_empty_pilot_has_no_results(spark, tmp_path):
    empty_assignment_df = create_constant_table(spark, [], ASSIGNMENT_SCHEMA)
    empty_updates_df = made_up.table(spark, "subscriber_updates", [])
    assert (
        evaluate_pilot(
            empty_assignment_df, empty_updates_df, date(2024, 10, 1), str(tmp_path)
        ).collect()
        == []
    )
