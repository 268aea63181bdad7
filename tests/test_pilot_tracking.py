"""Test daily pilot progress and the targeting curve against reference SQL and known effects."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.cli import main
from stayscope.operators.reshape import create_constant_table
from stayscope.operators.survival import (
    build_life_tables,
    pool_life_tables,
    add_sequential_test,
)
from stayscope.operators.uplift import (
    compute_qini_coefficient,
    compute_ranked_gains,
    build_targeting_curve,
)
from stayscope.plans.pilot_results import evaluate_pilot
from stayscope.plans.pilot_tracking import evaluate_targeting, track_pilot
from stayscope.queries import campaigns, inputs
from stayscope.queries.campaigns_sql import DAILY_RETENTION_AND_EVIDENCE, TOP_RISK_LIFT
from tests import made_up
from tests.compare import assert_matches_sql, index_by, read_published
from tests.test_pilot_results import ASSIGNMENT_SCHEMA

START = made_up.START.date()


def format_assignment_sql(sql: str, base_dir) -> str:
    return sql.format(assignment=f"'{base_dir}/assignment/*.parquet'")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (campaigns.pilot_progress, DAILY_RETENTION_AND_EVIDENCE),
        (campaigns.pilot_targeting, TOP_RISK_LIFT),
    ],
    ids=["progress", "targeting"],
)
def test_default_pilot_matches_reference_sql(spark, data_dir, tmp_path, query, sql):
    result_df = query(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df, format_assignment_sql(sql, tmp_path), data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic pilot with known treatment effects and return its directory.

    'call' retains high-risk customers, 'upsell' increases churn, and all 'doomed' customers churn.
    Some updates occur exactly at midnight or before the start date. The data is skewed: one
    customer accounts for a third of the updates.
    """
    rng = np.random.default_rng(3)
    assignments = [("alone", "untested", 0.99, "control")]
    updates = []
    for i in range(3006):
        treated = i % 2
        risk = 0.5 if i % 3 == 0 else rng.random()
        offer = "doomed" if i < 6 else ["call", "upsell"][i // 2 % 2]
        churn_probabilities = {
            "call": 0.5 - 0.5 * treated * (risk >= 0.5),
            "upsell": 0.5 + 0.3 * treated,
        }
        label_updates = [("Yes", -1), ("No", 0)]
        if rng.random() < churn_probabilities.get(offer, 1):
            label_updates += [
                ("Yes", 12 * int(rng.integers(58))),
                ("No", 800),
                ("Yes", 900),
            ]
        for label, hour in label_updates:
            record = made_up.customer(str(i), churn_label=label)
            updates.append(made_up.update(len(updates), record, hour))
        assignments.append((str(i), offer, risk, ["control", "treatment"][treated]))
    updates += [
        *updates[2:3] * 5000,
        made_up.update(-1, made_up.customer(None), 24 * 40),
    ]
    input_dir = made_up.write_tables(
        tmp_path_factory.mktemp("pilot"), {"subscriber_updates": updates}
    )
    create_constant_table(spark, assignments, ASSIGNMENT_SCHEMA).write.parquet(
        f"{input_dir}/assignment"
    )
    return input_dir


def run(command: str, input_dir: str, output_dir) -> None:
    paths = [f"{input_dir}/assignment", f"{input_dir}/subscriber_updates.parquet"]
    main([command, *paths, str(output_dir), "--start", str(START)])


@pytest.mark.usefixtures("like_a_cluster")
def test_verdicts_match_injected_effects(spark, planted, tmp_path):
    run("pilot-progress", planted, tmp_path)
    progress_df = spark.read.parquet(f"{tmp_path}/progress")
    assert_matches_sql(
        progress_df,
        format_assignment_sql(DAILY_RETENTION_AND_EVIDENCE, planted),
        planted,
    )
    final_rows = index_by(progress_df.where("day >= 40"), "primary_intervention")
    verdicts = [final_rows[offer].verdict for offer in ("call", "upsell", "doomed")]
    assert (
        verdicts == ["lowers churn", "raises churn", "undecided"]
        and "untested" not in final_rows
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_targeting_curve_groups_ties_and_ends_at_overall_lift(spark, planted, tmp_path):
    run("pilot-targeting", planted, tmp_path)
    targeting_df = spark.read.parquet(f"{tmp_path}/targeting")
    assert_matches_sql(
        targeting_df, format_assignment_sql(TOP_RISK_LIFT, planted), planted
    )
    assert read_published(tmp_path, "ranking").ci_lower.item() > 0

    tables = spark.read.parquet(f"{planted}/assignment"), inputs.updates(spark, planted)
    overall = index_by(
        evaluate_pilot(*tables, START, str(tmp_path), [30]), "primary_intervention"
    )["all"]
    steps = index_by(targeting_df, "step")
    assert len(steps) < 16 and steps[20].customers == overall.customers
    assert steps[20].lift == approx(overall.adjusted_lift)


def test_sequential_test_controls_type_i_error_and_recovers_hazard_ratio(spark):
    """Simulate 600 trials, with a hazard ratio of 0.7 in the odd-numbered ones.

    The higher-risk stratum has a higher probability of treatment.
    """
    rng, size = np.random.default_rng(11), 600_000
    trial = np.arange(size) % 600
    stratum = rng.integers(2, size=size)
    treated = rng.random(size) < 0.35 + 0.3 * stratum
    hazard = (0.01 + 0.02 * stratum) * np.where(treated & (trial % 2 == 1), 0.7, 1)
    units = {
        "trial": trial,
        "stratum": stratum,
        "treated": treated,
        "day": rng.geometric(hazard),
    }
    life_tables_df = build_life_tables(
        spark.createDataFrame(pd.DataFrame(units)), ["trial", "stratum"], 60
    )
    daily_stats = add_sequential_test(
        pool_life_tables(life_tables_df, ["trial"]), ["trial"]
    ).toPandas()

    null_trials, effect_trials = (
        daily_stats[daily_stats.trial % 2 == parity].sort_values("day")
        for parity in (0, 1)
    )
    cumulative = null_trials.groupby("trial")[["score", "information"]].cumsum()
    naive_rejections = cumulative.score.abs() > 1.96 * np.sqrt(cumulative.information)
    assert naive_rejections.groupby(null_trials.trial).any().mean() > 0.2
    assert null_trials[null_trials.day == 60].direction.notna().mean() <= 0.05

    covered = (effect_trials.ratio_lower < 0.7) & (effect_trials.ratio_upper > 0.7)
    assert covered.groupby(effect_trials.trial).all().mean() >= 0.95
    assert (effect_trials[effect_trials.day == 60].direction == -1).mean() > 0.85
    assert effect_trials[effect_trials.day == 60].hazard_ratio.mean() == approx(
        0.7, abs=0.02
    )


@pytest.mark.parametrize("helped", ["riskiest", "safest", "everybody"])
def test_qini_is_positive_only_when_uplift_increases_with_risk(spark, helped):
    rng, size = np.random.default_rng(5), 40_000
    risk = rng.random(size)
    treated = rng.random(size) < 0.3
    is_responder = {
        "riskiest": risk > 0.5,
        "safest": risk < 0.5,
        "everybody": risk >= 0,
    }[helped]
    outcome = (
        rng.random(size) < 0.7 - 0.5 * risk + 0.2 * treated * is_responder
    ).astype(int)
    units = pd.DataFrame(
        {"stratum": 0, "treated": treated, "covariate": risk, "outcome": outcome}
    )
    ranked_df = compute_ranked_gains(spark.createDataFrame(units), ["stratum"])

    residuals = outcome - np.polyval(np.polyfit(risk, outcome, 1), risk)
    gains = (residuals / (treated.mean() - 1 + treated))[np.argsort(-risk)]
    expected_qini = np.trapezoid(np.r_[0, np.cumsum(gains - gains.mean())]) / size**2
    qini, std_error = compute_qini_coefficient(ranked_df).first()
    assert qini == approx(expected_qini) and std_error == approx(
        gains.std() / np.sqrt(12 * size), rel=0.1
    )
    true_qini = {"riskiest": 0.025, "safest": -0.025, "everybody": 0}[helped]
    assert qini == approx(true_qini, abs=3 * std_error)
    top_half = index_by(build_targeting_curve(ranked_df, 2), "step")[1]
    assert top_half.advantage == approx(4 * true_qini, abs=3 * top_half.advantage_error)


def test_progress_is_empty_before_pilot_starts(spark, planted, tmp_path):
    tables = spark.read.parquet(f"{planted}/assignment"), inputs.updates(spark, planted)
    assert track_pilot(*tables, date(2030, 1, 1), str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [track_pilot, evaluate_targeting])
def test_rejects_duplicate_assignments_and_accepts_empty_input(spark, tmp_path, job):
    empty_updates_df = made_up.table(spark, "subscriber_updates", [])
    duplicates_df = create_constant_table(
        spark, [("a", "call", 0.5, "control")] * 2, ASSIGNMENT_SCHEMA
    )
    with pytest.raises(DataCheckError, match="ids are unique"):
        job(duplicates_df, empty_updates_df, START, str(tmp_path))
    assert (
        job(duplicates_df.limit(0), empty_updates_df, START, str(tmp_path)).collect()
        == []
    )
