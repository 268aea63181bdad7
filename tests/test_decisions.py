"""Tests for campaign economics and customer selection under budget and capacity constraints."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.operators import admission, decisions, economics, policies
from stayscope.operators.decisions import Policy
from stayscope.operators.economics import Assumptions
from stayscope.operators.reshape import create_constant_table
from stayscope.plans.retention import export_action_plan, export_campaign
from stayscope.queries import campaigns
from stayscope.queries.decisions import decision_plan_export, decision_policy_sweep
from stayscope.queries.decisions_sql import ACTION_PLAN_METRICS, DECISION_POLICY_SWEEP
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows, index_by, read_published
from tests.made_up import customer


def _make_campaign_df(spark, rows):
    return create_constant_table(
        spark,
        [(*row, "early_onboarding", 4000) for row in rows],
        "customer_id string, predicted_churn_probability double, monthly_charge double, "
        "base_offer_cost double, primary_intervention string, cltv bigint",
    )


@pytest.fixture(params=[0, 1000], ids=["full ranking", "short list"])
def short_list(spark, request):
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", request.param)
    yield request.param
    spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")


def test_budget_boundaries_and_cost_window_requires_group_limit(
    spark, monkeypatch, short_list
):
    physical_plans = []
    original_ordered_blocks = admission.ordered_blocks

    def capture_plan(queue, order_by):
        physical_plans.append(queue._jdf.queryExecution().executedPlan().toString())
        return original_ordered_blocks(queue, order_by)

    monkeypatch.setattr(admission, "ordered_blocks", capture_plan)
    candidates = spark.range(4).selectExpr(
        "int(id) AS plan",
        "0 AS place",
        "9.625D AS expected_cost",
        "true AS economically_eligible",
    )
    budgets = [9.6249996, 9.6249999995, 9.625, 1e305]
    result_df = admission.select_within_limits(
        candidates, ["place"], {n: (b, 2) for n, b in enumerate(budgets)}
    )
    assert_rows(
        result_df.select("plan", "outcome"), enumerate(["budget", *["selected"] * 3])
    )
    assert (
        ("Window" in physical_plans[0])
        == ("WindowGroupLimit" in physical_plans[0])
        == bool(short_list)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_selection_matches_sequential_greedy_reference(spark, short_list):
    rng = random.Random(short_list)
    cost_options = [
        [9.625],
        [0, 5, 40],
        [0.1, 0.2, 0.7],
        [9.625, 11.5, 19, 32.125],
        range(1, 200),
    ]
    rows, limits, expected = [], {}, []
    for plan, size in enumerate([900, 700, 500, 0, 1, *[25] * 55]):
        costs = [float(rng.choice(cost_options[-1 - plan % 5])) for _ in range(size)]
        eligible = [rng.random() < 0.85 for _ in range(size)]
        exact_budget = sum(
            cost
            for cost, is_eligible in zip(costs[: size // 2], eligible)
            if is_eligible
        )
        budget = rng.choice([exact_budget, round(sum(costs) * rng.random(), 2)])
        limits[plan] = (
            0 if plan % 11 == 7 else budget,
            rng.choice([size, rng.randint(0, size)]),
        )
        rows += [(plan, rank, *row) for rank, row in enumerate(zip(costs, eligible))]
        outcomes = brute_force.select_greedily(costs, eligible, *limits[plan])
        expected += [(plan, *ranked_outcome) for ranked_outcome in enumerate(outcomes)]
    candidates = create_constant_table(
        spark,
        rng.sample(rows, len(rows)),
        "plan int, place int, expected_cost double, economically_eligible boolean",
    )
    assert {row[2] for row in expected} == {
        "selected",
        "non_positive",
        "budget",
        "capacity",
    }
    result_df = admission.select_within_limits(candidates, ["place"], limits)
    assert_rows(result_df.select("plan", "place", "outcome"), expected)


@pytest.mark.parametrize(
    ("policy", "outcomes"),
    [
        (Policy(42, 9), ["selected", "budget", "selected", "budget"]),
        (Policy(42, 2), ["selected", "budget", "selected", "capacity"]),
        (Policy(42, 1), ["selected", "capacity", "capacity", "capacity"]),
        (Policy(1e99, 3), ["selected", "selected", "selected", "capacity"]),
        (Policy(0, 9), ["budget"] * 4),
        (Policy(0, 0), ["capacity"] * 4),
        (
            Policy(99, 1, "saves_per_dollar"),
            ["capacity", "capacity", "selected", "capacity"],
        ),
        (Policy(99, 1, "churn_risk"), ["capacity", "selected", "capacity", "capacity"]),
    ],
)
def test_skips_candidates_over_limits_and_breaks_ties_by_id(spark, policy, outcomes):
    rows = [
        ("a", 0.9, 110, 75),
        ("b", 0.95, 100, 75),
        ("c'1", 0.5, 60, 15),
        ("c'2", 0.5, 60, 15),
        ("e", 0.99, None, 15),
    ]
    decisions_df = decisions.decide(_make_campaign_df(spark, rows[::-1]), policy)
    expected = zip([row[0] for row in rows], [*outcomes, "non_positive"])
    assert_rows(decisions_df.select("customer_id", "outcome"), expected)


def test_expected_values_match_closed_form(spark):
    campaign = _make_campaign_df(spark, [("a", 0.8, 100, 40)])
    row = economics.add_expected_values(campaign).first()
    assert (row.expected_saves, row.expected_margin, row.expected_cost) == approx(
        (0.105, 88.2, 19)
    )
    assert (row.expected_net_benefit, row.expected_roi) == approx((69.2, 69.2 / 19))
    base = index_by(economics.scenario_results(campaign), "scenario")["Base"]
    assert (base.net_benefit, base.cost_per_save) == approx((69.2, 19 / 0.105))
    zero_cost = Assumptions(contact_cost_per_target=0, offer_cost_multiplier=0)
    row = economics.add_expected_values(campaign, zero_cost).first()
    assert (row.expected_roi, row.save_efficiency, row.economically_eligible) == (
        None,
        None,
        True,
    )


def test_empty_campaign_has_zero_cost_and_no_selections(spark):
    empty_df = _make_campaign_df(spark, [])
    scenarios = economics.scenario_results(empty_df).select(
        "customers", "net_benefit", "roi"
    )
    assert_rows(scenarios, [(0, 0.0, None)] * 3)
    assert_rows(
        economics.campaign_report(empty_df), [("all", 0, 0.0, None, 0.0, 0.0, 0, 0.0)]
    )
    assert economics.summarize_top_risk(empty_df).collect() == []
    assert decisions.contact_list(decisions.decide(empty_df)).collect() == []
    assert_rows(
        decisions.compute_save_rate_sensitivity(empty_df).select(
            "scenario", "selected_customers"
        ),
        [("Lower", 0), ("Selected", 0), ("Upper", 0)],
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (Assumptions, {"reach_rate": 1.01}),
        (Assumptions, {"incremental_save_rate": -0.1}),
        (Assumptions, {"gross_margin_rate": math.nan}),
        (Assumptions, {"retention_horizon_months": 0}),
        (Assumptions, {"contact_cost_per_target": -1}),
        (Policy, {"budget": -1}),
        (Policy, {"capacity": -1}),
        (Policy, {"capacity": 2.5}),
        (Policy, {"objective": "profit"}),
    ],
)
def test_invalid_settings_raise_error_with_field_name(kind, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        kind(**settings)


def test_rejects_missing_campaign_column_and_zero_size(spark, tmp_path):
    campaign = _make_campaign_df(spark, [])
    with pytest.raises(DataCheckError, match="base_offer_cost"):
        export_action_plan(campaign.drop("base_offer_cost"), str(tmp_path))
    with pytest.raises(ValueError, match="at least one"):
        economics.summarize_top_risk(campaign, size=0)


def test_batched_policy_sweep_matches_sql_and_reports_rejections(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(policies, "POLICIES_PER_BATCH", 3)
    sweep_df = decision_policy_sweep(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(sweep_df, DECISION_POLICY_SWEEP, awkward_dir)
    assert sorted(read_published(tmp_path, "refusals").itertuples(index=False)) == [
        (5, "acceptance_rate is missing"),
        (5, "reach_rate exceeds 1"),
        (6, "budget_per_candidate is negative"),
        (6, "objective is unknown"),
        (6, "retention_horizon_months is zero"),
    ]


def test_action_plan_matches_sql_and_omits_customer_ids(spark, data_dir, tmp_path):
    plan = decision_plan_export(spark, data_dir, str(tmp_path))
    assert_matches_sql(plan.drop("recommended_action"), ACTION_PLAN_METRICS, data_dir)
    saved_plan = read_published(tmp_path, "action_plan")
    summary = read_published(tmp_path, "summary").iloc[0]
    assert (
        list(saved_plan) == plan.columns
        and saved_plan.recommended_action.str.endswith(".").all()
    )
    assert saved_plan.customers.sum() == summary.selected_customers <= summary.capacity
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "action_plan",
        "summary",
    ]


def test_campaign_export_writes_consistent_tables(spark, awkward_dir, tmp_path):
    metrics_df = campaigns.retention_strategy_export(spark, awkward_dir, str(tmp_path))
    totals = index_by(metrics_df, "primary_intervention")["all"]
    report = read_published(tmp_path, "report").iloc[0]
    assert len(read_published(tmp_path, "campaign")) == totals.customers
    assert sum(report.intervention_counts.values()) == totals.customers
    assert read_published(tmp_path, "interventions").net_benefit.sum() == approx(
        totals.base_net_benefit
    )
    expected_counts = {
        "scenarios": 3,
        "scenario_measures": 9,
        "sensitivity": 25,
        "catalogue": 8,
    }
    assert {
        name: len(read_published(tmp_path, name)) for name in expected_counts
    } == expected_counts


def test_campaign_export_rejects_duplicate_scores_and_unexpected_size(spark, tmp_path):
    features = made_up.features(spark, [customer("a")])
    scores = create_constant_table(
        spark, [("a", 0.9)], "customer_id string, probability double"
    )
    with pytest.raises(
        SparkRuntimeException, match="customer a has more than one score"
    ):
        export_campaign(features, scores.union(scores), str(tmp_path))
    with pytest.raises(DataCheckError, match="there are 2 customers"):
        export_campaign(features, scores, str(tmp_path), expected_size=2)
    assert not list(tmp_path.iterdir())
