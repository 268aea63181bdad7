"""Test guardrails, group lift and rollout decisions against reference results and known effects."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.cli import main
from stayscope.functions.tails import chi_square_tail
from stayscope.operators.economics import Assumptions, summarize_interventions
from stayscope.operators.features import SERVICES
from stayscope.operators.reshape import create_constant_table
from stayscope.plans.pilot_safety import check_guardrails, compare_groups
from stayscope.plans.rollout import required_sample_size_sql, plan_rollout
from stayscope.queries import campaigns, inputs
from tests import made_up
from tests.compare import index_by, read_published, read
from tests.test_pilot_results import ASSIGNMENT_SCHEMA

Z_95 = 1.959963984540054
START = made_up.START
END = made_up.START + timedelta(30)
CONTRACT_TYPES = ["Month-to-Month", "One Year", "Two Year"]
CAMPAIGN_SCHEMA = (
    "customer_id string, primary_intervention string, predicted_churn_probability double, "
    "monthly_charge double, base_offer_cost double"
)
LIFT_SCHEMA = (
    "primary_intervention string, horizon_days int, matured boolean, "
    "customers bigint, retained bigint, control_customers bigint, control_retained bigint"
)


def get_latest_records_before(data_dir: str, cutoff) -> dict[str, dict]:
    updates = read(data_dir, "subscriber_updates").sort_values(
        ["changed_at", "update_id"]
    )
    versions = pd.concat(
        [read(data_dir, "subscribers"), updates[updates.changed_at < cutoff]]
    )
    return {version["customer_id"]: version for version in versions.to_dict("records")}


def detect_adverse_changes(old: dict, new: dict) -> dict[str, bool]:
    shorter_contracts = (
        CONTRACT_TYPES[: CONTRACT_TYPES.index(old["contract"])]
        if old["contract"] in CONTRACT_TYPES
        else []
    )
    return {
        "bill_reduced": new["monthly_charge"] < old["monthly_charge"],
        "contract_shortened": new["contract"] in shorter_contracts,
        "service_dropped": any((old[s], new[s]) == ("Yes", "No") for s in SERVICES),
        "satisfaction_fell": new["satisfaction_score"] < old["satisfaction_score"],
    }


def compute_pooled_effect(strata: list[list[tuple]]) -> tuple | None:
    """Return the pooled customer count, outcome count, adjusted effect and standard error.

    Each stratum is a list of (member, outcome) pairs. Return None if no stratum has both arms.
    """
    stratum_stats = []
    for stratum in strata:
        rows = [
            (m.arm == "treatment", m.predicted_churn_probability, y) for m, y in stratum
        ]
        arm, p, y = np.array(rows, float).T
        if 0 < arm.sum() < len(arm):
            residuals = y - (np.cov(p, y)[0, 1] / p.var(ddof=1) if np.ptp(p) else 0) * p
            variance = residuals.var(ddof=1) * (1 / arm.sum() + 1 / (1 - arm).sum())
            stratum_stats.append(
                (
                    len(y),
                    y.sum(),
                    residuals[arm == 1].mean() - residuals[arm == 0].mean(),
                    variance,
                )
            )
    if not stratum_stats:
        return None
    n, outcomes, effects, variances = np.array(stratum_stats).T
    return (
        n.sum(),
        outcomes.sum(),
        n @ effects / n.sum(),
        math.sqrt(n**2 @ variances) / n.sum(),
    )


def test_guardrails_match_reference_implementation(spark, data_dir, tmp_path):
    result = campaigns.pilot_guardrails(spark, data_dir, str(tmp_path))
    result = index_by(result, "guardrail", "primary_intervention")
    old = get_latest_records_before(data_dir, START)
    new = get_latest_records_before(data_dir, END)
    strata = defaultdict(lambda: defaultdict(list))
    for member in read_published(tmp_path, "assignment").itertuples():
        for guardrail, occurred in detect_adverse_changes(
            old[member.customer_id], new[member.customer_id]
        ).items():
            for row in (member.primary_intervention, "all"):
                strata[guardrail, row][member.primary_intervention].append(
                    (member, occurred)
                )
    expected = {
        key: stats
        for key, group_strata in strata.items()
        if (stats := compute_pooled_effect(group_strata.values()))
    }

    assert result.keys() == expected.keys() and any(
        row.harmed for row in result.values()
    )
    ranked_p_values = list(
        enumerate(sorted(row.p_value for row in result.values()), start=1)
    )
    for key, (customers, harmed, excess, std_error) in expected.items():
        row = result[key]
        assert (row.customers, row.harmed, row.matured) == (customers, harmed, True)
        assert row.excess == approx(excess)
        assert row.ci_upper == (approx(excess + Z_95 * std_error) if harmed else None)
        assert row.p_value == approx(
            math.erfc(abs(excess / std_error) / 2**0.5) if harmed else 1
        )
        scaled_p_values = (
            p * len(ranked_p_values) / rank
            for rank, p in ranked_p_values
            if p >= row.p_value
        )
        assert row.adjusted_p_value == approx(min(scaled_p_values))


@pytest.mark.usefixtures("like_a_cluster")
def test_group_lift_matches_reference_implementation(spark, data_dir, tmp_path):
    result = index_by(
        campaigns.pilot_group_lift(spark, data_dir, str(tmp_path)),
        "attribute",
        "segment",
    )
    old = get_latest_records_before(data_dir, START)
    new = get_latest_records_before(data_dir, END)
    risk_bands = ["under 50%", "50% to under 70%", "70% or more"]
    age_bands = {29: "19–29", 44: "30–44", 59: "45–59", 69: "60–69", math.inf: "70+"}
    strata = defaultdict(lambda: defaultdict(list))
    for member in read_published(tmp_path, "assignment").itertuples():
        record, p = old[member.customer_id], member.predicted_churn_probability
        groups = {name: record[name] for name in ("gender", "senior_citizen")}
        groups["age_group"] = next(
            (age_bands[max_age] for max_age in age_bands if record["age"] <= max_age),
            None,
        )
        groups["risk_band"] = risk_bands[(p >= 0.5) + (p >= 0.7)]
        retained = new[member.customer_id]["churn_label"] != "Yes"
        for group in (group for group in groups.items() if pd.notna(group[1])):
            strata[group][member.primary_intervention].append((member, retained))
    expected = {
        key: stats
        for key, group_strata in strata.items()
        if (stats := compute_pooled_effect(group_strata.values()))
    }

    assert result.keys() == expected.keys()
    for key, row in result.items():
        actual = (row.customers, row.retained, row.adjusted_lift, row.standard_error)
        assert actual == approx(expected[key], abs=1e-9)
        comparable_stats = [
            expected[k]
            for k, other in result.items()
            if k[0] == key[0] and other.comparable
        ]
        _, _, lifts, std_errors = np.array(comparable_stats).T
        cochran_q = np.sum(
            ((lifts - np.average(lifts, weights=std_errors**-2)) / std_errors) ** 2
        )
        assert row.heterogeneity_p_value == approx(
            chi_square_tail(cochran_q, len(comparable_stats) - 1)
        )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic pilot with known treatment effects and return its directory.

    Both treatments reduce churn for women only, and 'upsell' increases service cancellations.
    Two changes fall outside the pilot window: every bill decreases before it starts, and treated
    customers shorten their contracts just after it ends.
    """
    rng = random.Random(8)
    records = []
    updates = []
    assignments = []
    for i in range(2400):
        treated = i % 2
        offer = ["call", "upsell"][i // 2 % 2]
        gender = "Other" if i < 8 else rng.choice(["Female", "Male", "Male", None])
        record = made_up.customer(str(i), gender=gender)
        pre_pilot = record | {"monthly_charge": 40.0}
        in_pilot = dict(pre_pilot)
        if rng.random() < (0.1 if treated and gender == "Female" else 0.4):
            in_pilot["churn_label"] = "Yes"
        if rng.random() < (0.3 if treated and offer == "upsell" else 0.1):
            in_pilot["phone_service"] = "No"
        post_pilot = in_pilot | {
            "contract": CONTRACT_TYPES[1 - treated],
            "churn_label": "Yes",
        }
        for version, hour in (
            (pre_pilot, -1),
            (post_pilot, 5),
            (in_pilot, 5),
            (post_pilot, 720),
        ):
            updates.append(made_up.update(len(updates), version, hour))
        records.append(record)
        assignments.append(
            (str(i), offer, rng.random(), ["control", "treatment"][treated])
        )
    tables = {
        "subscribers": records,
        "subscriber_updates": updates + updates[2:3] * 4000,
    }
    input_dir = made_up.write_tables(tmp_path_factory.mktemp("planted"), tables)
    create_constant_table(spark, assignments, ASSIGNMENT_SCHEMA).write.parquet(
        f"{input_dir}/assignment"
    )
    return input_dir


def run_review_command(command: str, input_dir: str, output_dir, *options: str) -> None:
    tables = ["assignment", "subscribers.parquet", "subscriber_updates.parquet"]
    paths = [f"{input_dir}/{name}" for name in tables]
    main([command, *paths, str(output_dir), "--start", "2024-10-01", *options])


def test_only_injected_adverse_effect_triggers_alarm(planted, tmp_path):
    run_review_command("pilot-guardrails", planted, tmp_path)
    rows = read_published(tmp_path, "guardrails").set_index(
        ["guardrail", "primary_intervention"]
    )
    assert set(rows.index[rows.alarm]) == {
        ("service_dropped", offer) for offer in ("upsell", "all")
    }
    upsell_row = rows.loc["service_dropped", "upsell"]
    assert upsell_row.excess == approx(0.2, abs=0.06)
    assert rows.drop("service_dropped", level=0).harmed.sum() == 0


def test_detects_lift_limited_to_one_group(planted, tmp_path):
    run_review_command(
        "pilot-groups",
        planted,
        tmp_path,
        "--attributes",
        "gender",
        "risk_band",
        "married",
    )
    rows = read_published(tmp_path, "group_lift").set_index("segment")
    assert rows.adjusted_lift[["Female", "Male"]].tolist() == approx([0.3, 0], abs=0.09)
    assert set(rows.index[~rows.comparable]) == {"Other"}
    p_values = rows.groupby("attribute").heterogeneity_p_value.max()
    assert (
        p_values.gender < 1e-4
        and p_values.risk_band > 0.01
        and pd.isna(p_values.married)
    )


@pytest.mark.parametrize(
    ("ids", "complaint"), [("b", "in the snapshot"), ("aa", "ids are unique")]
)
def test_rejects_snapshot_with_missing_or_duplicate_customers(
    spark, tmp_path, ids, complaint
):
    assignment_df = create_constant_table(
        spark, [("a", "call", 0.5, "control")], ASSIGNMENT_SCHEMA
    )
    snapshot_df = made_up.table(spark, "subscribers", map(made_up.customer, ids))
    empty_updates_df = made_up.table(spark, "subscriber_updates", [])
    with pytest.raises(DataCheckError, match=complaint):
        check_guardrails(
            assignment_df, snapshot_df, empty_updates_df, START.date(), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [check_guardrails, compare_groups])
def test_empty_pilot_returns_no_rows(spark, eventful_dir, tmp_path, job):
    empty_assignment_df = create_constant_table(spark, [], ASSIGNMENT_SCHEMA)
    features_df = inputs.features(spark, eventful_dir)
    empty_updates_df = made_up.table(spark, "subscriber_updates", [])
    assert (
        job(
            empty_assignment_df,
            features_df,
            empty_updates_df,
            START.date(),
            str(tmp_path),
        ).collect()
        == []
    )


def test_rollout_decisions_match_hand_calculated_values(spark, tmp_path):
    """Each intervention has a margin of $42,000 at risk and costs $1,900."""
    lift_rows = [
        ("scale", 30, True, 2000, 1800, 1000, 900),
        ("scale", 90, True, 2000, 1300, 1000, 600),
        ("scale", 180, False, 2000, 1200, 1000, 600),
        ("stop", 30, True, 2000, 1100, 1000, 600),
        ("continue", 30, True, 20, 20, 10, 10),
        ("wait", 30, False, 2000, 1300, 1000, 600),
        ("wait", 90, False, 2000, 1300, 1000, 600),
        ("all", 30, True, 9000, 5000, 4500, 2000),
    ]
    horizons = {"scale": 90, "stop": 30, "continue": 30, "wait": 30, "untested": None}
    customers = [
        (f"{name}{n}", name, 0.5, 100.0, 40.0) for name in horizons for n in range(100)
    ]
    campaign_df = create_constant_table(spark, customers, CAMPAIGN_SCHEMA)
    campaign_df.write.parquet(f"{tmp_path}/campaign")
    create_constant_table(spark, lift_rows, LIFT_SCHEMA).write.parquet(
        f"{tmp_path}/lift"
    )
    main(["rollout", f"{tmp_path}/campaign", f"{tmp_path}/lift", str(tmp_path)])

    rows = index_by(spark.read.parquet(f"{tmp_path}/rollout"), "primary_intervention")
    assert all(row.decision == name for name, row in rows.items())
    assert {name: row.horizon_days for name, row in rows.items()} == horizons
    scale_row = rows["scale"]
    risk_ratio = 300.5 / 400.5
    risk_ratio_upper = risk_ratio * math.exp(
        Z_95 * math.sqrt(1 / 300.5 + 1 / 400.5 - 2 / 1000.5)
    )
    assert (scale_row.prevented_share, scale_row.break_even_share) == approx(
        (1 - risk_ratio, 1900 / 42_000)
    )
    assert scale_row.net_benefit_lower == approx(42_000 * (1 - risk_ratio_upper) - 1900)
    measured_assumptions = Assumptions(
        incremental_save_rate=scale_row.measured_save_rate
    )
    assert summarize_interventions(
        campaign_df, measured_assumptions
    ).first().net_benefit == approx(scale_row.net_benefit)


def test_zero_margin_campaign_cannot_break_even(spark, tmp_path):
    campaign_df = create_constant_table(
        spark, [("a", "call", 0.5, 0.0, 40.0)], CAMPAIGN_SCHEMA
    )
    lift_df = create_constant_table(
        spark, [("call", 30, True, 2000, 1300, 1000, 600)], LIFT_SCHEMA
    )
    row = plan_rollout(
        campaign_df, lift_df, str(tmp_path), Assumptions(reach_rate=0)
    ).first()
    assert row.decision == "stop"
    assert (
        row.break_even_share
        is row.measured_save_rate
        is row.pilot_customers_needed
        is None
    )


def test_required_sample_size_achieves_target_power(spark):
    arm_size = spark.sql(
        f"SELECT {required_sample_size_sql('0.2D', '0.3D', 0.95, 0.8)} DIV 2"
    ).first()[0]
    control, treated = (
        np.random.default_rng(9).binomial(arm_size, [[0.3], [0.24]], (2, 20_000))
        / arm_size
    )
    std_errors = np.sqrt((control * (1 - control) + treated * (1 - treated)) / arm_size)
    assert np.mean(control - treated > Z_95 * std_errors) == approx(0.8, abs=0.015)


def test_no_intervention_is_scaled_without_treatment_effect(spark, data_dir, tmp_path):
    rows = index_by(
        campaigns.pilot_rollout(spark, data_dir, str(tmp_path)), "primary_intervention"
    )
    expected_counts = (
        read_published(tmp_path, "assignment")
        .primary_intervention.value_counts()
        .to_dict()
    )
    assert {name: row.pilot_customers for name, row in rows.items()} == expected_counts
    assert {row.decision for row in rows.values()} <= {"continue", "stop"}
