"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import timedelta

import pytest

from stayscope.modeling.contributions import Explainer
from stayscope.modeling.encoding import Term
from stayscope.modeling.logistic import LogisticModel
from stayscope.modeling.marginals import marginal_profiles
from stayscope.operators import (
    decisions,
    filters,
    geography,
    metrics,
    policies,
    quality,
    segments,
)
from stayscope.operators.campaign import assign_interventions
from stayscope.operators.economics import BASE_ASSUMPTIONS
from stayscope.operators.reshape import create_constant_table
from stayscope.operators.scores import get_latest_scores
from stayscope.plans.pilot import assign_arms, export_pilot
from stayscope.plans.retention import simulate_campaign
from stayscope.queries import inputs
from stayscope.queries.campaigns import pilot_assignment
from stayscope.queries.feeds import model_monitoring_report
from tests import made_up
from tests.compare import assert_rows, index_by, read_published
from tests.made_up import CHURNED_FIELDS, START, customer, update

MONTHLY = {"contract": "Month-to-Month"}
FIBER = {"internet_type": "Fiber Optic"}
# Predicts a churn probability of 0.75 for month-to-month contracts and 0.25 otherwise.
TERMS = [
    ("intercept", "intercept", "", "", 1, 0, 1, -math.log(3)),
    ("monthly", "level", "contract", "Month-to-Month", 0, 0, 1, 2 * math.log(3)),
]
MODEL = LogisticModel(TERMS[0][-1], {Term(*TERMS[1][:-1]): TERMS[1][-1]})


def _make_campaign_df(spark):
    return create_constant_table(
        spark,
        [
            ("a", 1.0, 200.0, 40.0, "dear", "Female", "No"),
            ("b", 0.5, 200.0, 16.0, "cheap", "Female", "No"),
            ("c", 0.5, 100.0, 40.0, "dear", "Male", None),
            ("d", 0.4, 10.0, 40.0, "dear", "Male", "Yes"),
        ],
        "customer_id string, predicted_churn_probability double, monthly_charge double, "
        "base_offer_cost double, primary_intervention string, gender string, senior_citizen string",
    )


def test_assigns_first_matching_intervention(spark):
    cases = {
        "high_value_outreach": {
            **MONTHLY,
            **FIBER,
            "tenure_in_months": 1,
            "cltv": 4527,
        },
        "early_fiber_assurance": {
            **MONTHLY,
            **FIBER,
            "tenure_in_months": 6,
            "cltv": 4526,
        },
        "early_onboarding": {**MONTHLY, "tenure_in_months": 6, "senior_citizen": "Yes"},
        "senior_assistance": {**MONTHLY, **FIBER, "senior_citizen": "Yes"},
        "fiber_quality": {**MONTHLY, **FIBER, "tenure_in_months": 13},
        "support_bundle": {**MONTHLY, "tenure_in_months": 7, "city": "Port Velmora"},
        "city_investigation": {"city": "Port Velmora", "contract": None},
        "competitor_response": {"city": "port velmora"},
    }
    records = [
        customer(name, monthly_charge=90.0, **overrides)
        for name, overrides in cases.items()
    ]
    features_df = made_up.features(spark, [*records, customer(**CHURNED_FIELDS)])
    assigned_df = assign_interventions(
        features_df.selectExpr("*", "0.32D AS probability")
    )
    assert_rows(
        assigned_df.select("customer_id", "primary_intervention"), zip(cases, cases)
    )


def test_selects_latest_valid_score_and_audits_score_join(spark):
    day = timedelta(days=1)
    rows = [("a", START, 0.9), ("a", START + day, 0.2), ("a", START + day, 0.3)]
    rows += [
        ("a", START + 2 * day, 55.0),
        ("b", START, None),
        (None, START, 0.5),
        ("x", START, 1.0),
    ]
    scores_df = made_up.table(spark, "risk_scores", rows)
    assert_rows(get_latest_scores(scores_df), [("a", 0.3), ("x", 1.0)])
    audit_df = quality.audit_score_join(
        made_up.features(spark, map(customer, "abc")), scores_df
    )
    assert_rows(audit_df, [(3, 1, 1, 1, 7, 1, 1, 2, False)])


def test_reconcile_split_classifies_issues_by_precedence(spark):
    rows = [("a", "train"), ("b", "train"), ("b", "test"), ("b", "Test"), ("c", "Test")]
    rows += [("d", "test"), ("d", "test"), ("x", "train"), (None, "test")]
    members_df = made_up.table(spark, "split_members", rows)
    assert_rows(
        quality.reconcile_split(
            made_up.features(spark, map(customer, "abcde")), members_df
        ),
        [
            ("b", "overlap", 3),
            ("c", "bad_label", 1),
            ("d", "repeated", 2),
            ("e", "missing", 0),
            ("x", "unknown_customer", 1),
        ],
    )


def test_duplicate_id_versions_are_compared_by_value_not_as_strings(spark):
    pairs = {
        "zero": ({"total_refunds": 0.0}, {"total_refunds": -0.0}),
        "blank": ({"offer": None}, {"offer": ""}),
        "word": ({"offer": None}, {"offer": "null"}),
        "moved": ({"offer": "x", "city": None}, {"offer": None, "city": "x"}),
    }
    records = [
        customer(name, **overrides)
        for name, pair in pairs.items()
        for overrides in pair
    ]
    records = made_up.table(spark, "subscribers", records).selectExpr(
        "*", "'f' AS file_name"
    )
    assert_rows(
        quality.find_duplicate_ids(records).select("customer_id", "versions"),
        [("zero", 1), ("blank", 2), ("word", 2), ("moved", 2)],
    )


def test_data_quality_audits_on_small_batch(spark):
    invalid_record = customer("b", age=29, latitude=-91.0, total_revenue=1000.5)
    records = [
        customer("a"),
        customer("a"),
        customer("b"),
        invalid_record,
        customer(None, total_refunds=None),
    ]
    records = made_up.table(spark, "subscribers", records).selectExpr(
        "*", "'f' AS file_name"
    )
    assert_rows(quality.audit_records(records), [(5, 1, 2, 1, 5, 45)])
    assert_rows(
        quality.find_duplicate_ids(records),
        [("a", 2, 1, 1, False), ("b", 2, 2, 1, True)],
    )
    assert_rows(
        quality.count_consistency_violations(records).where("failed_rows > 0"),
        [("under_30", 1)],
    )
    out_of_range_df = quality.count_range_violations(records).where("failed_rows > 0")
    assert_rows(out_of_range_df, [("latitude", 1, -91.0, 26.5)])
    assert_rows(quality.reconcile_revenue(records), [(5, 1, 2, 0.5)])


def test_filters_never_match_null_and_empty_list_matches_all_rows(spark):
    features_df = made_up.features(
        spark,
        [
            customer("a", tenure_in_months=2, **MONTHLY, **CHURNED_FIELDS),
            customer("b", tenure_in_months=None, monthly_charge=80.0),
            customer("c", gender=None),
        ],
    )
    saved_filters = [
        (1, "gender", ["Female", None]),
        (2, "gender", []),
        (3, "gender", [None]),
    ]
    saved_filters = made_up.table(
        spark, "saved_filters", [*saved_filters, (4, "shoe_size", [])]
    )
    assert_rows(
        filters.compute_filter_kpis(features_df, saved_filters),
        [
            (1, True, 2, 0.5, 2.0, 65.0),
            (2, True, 3, 1 / 3, 11.0, 60.0),
            (3, True, 0, None, None, None),
            (4, False, None, None, None, None),
        ],
    )
    comparison_df = filters.compare_within_filters(
        features_df, saved_filters, ["contract"]
    ).where("filter_id = 1")
    assert_rows(
        comparison_df.select("segment", "churn_rate", "rate_rank"),
        [("Month-to-Month", 1.0, 1), ("One Year", 0.0, 2)],
    )
    assert_rows(
        filters.filter_customers_with_kpis(
            features_df, {"gender": ["Female", "Female"], "contract": []}
        ),
        [("a", 1, 2, 50.0, 2, 0.5, 2.0, 65.0), ("b", 0, None, 80.0, 2, 0.5, 2.0, 65.0)],
    )


def test_cohorts_and_hotspots_exclude_null_keys(spark):
    city_outcomes = [
        ("A", CHURNED_FIELDS),
        ("A", {}),
        *[("B", CHURNED_FIELDS), ("B", {})] * 2,
        ("C", CHURNED_FIELDS),
    ]
    records = [customer(city=city, **outcome) for city, outcome in city_outcomes]
    features_df = made_up.features(
        spark, records + [customer(city=None, contract=None)] * 2
    )
    cohorts_df = segments.lifecycle_cohorts(features_df)
    assert_rows(
        cohorts_df.select(
            "segment", "customers", "churned_customers", "monthly_charge_exposure"
        ),
        [("One Year", 7, 4, 350.0), ("DSL", 9, 4, 450.0)],
    )
    assert_rows(
        geography.hotspots(features_df, {"city": 2}),
        [("city", "B", 1, 4, 2, 2, 100.0, 0.5), ("city", "A", 2, 2, 1, 1, 50.0, 0.5)],
    )


def test_tied_scores_share_one_curve_point(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]
    assert_rows(
        metrics.compute_curve_points(
            create_constant_table(spark, rows, "churn_flag int, probability double")
        ),
        [
            (0.9, 1, 0, 0.5, 0.0, 1.0),
            (0.5, 2, 1, 1.0, 0.5, 2 / 3),
            (0.1, 2, 2, 1.0, 1.0, 0.5),
        ],
    )


def test_marginal_profiles_and_contact_reasons_for_single_term_model(spark):
    features_df = made_up.features(spark, [customer(**MONTHLY), *[customer()] * 3])
    profiles_df = marginal_profiles(
        MODEL, features_df, ["monthly_charge"], ["contract"]
    )
    assert_rows(
        profiles_df.select("grid_value", "mean_probability", "change_from_background"),
        [
            ("Month-to-Month", 0.75, 0.375),
            ("One Year", 0.25, -0.125),
            ("50.00", 0.375, 0.0),
        ],
    )
    assert_rows(
        Explainer.fit(MODEL, features_df).contact_reasons(features_df),
        [("support_bundle", "contract", 1, 1.0, 0.75, 1.5 * math.log(3))],
    )


def test_contact_categories_and_selection_rates(spark):
    decisions_df = decisions.decide(_make_campaign_df(spark))
    contacts_df = decisions.contact_list(decisions_df)
    assert_rows(
        contacts_df.select(
            "customer_id", "decision_rank", "cumulative_cost", "decision_category"
        ),
        [
            ("a", 1, 19.0, "priority"),
            ("b", 2, 29.0, "low_cost"),
            ("c", 3, 48.0, "targeted"),
        ],
    )
    assert_rows(
        decisions.compute_selection_rates(decisions_df).select(
            "group_value", "selection_rate"
        ),
        [("Female", 1.0), ("Male", 0.5), ("No", 1.0), ("Yes", 0.0)],
    )


def test_policy_simulation_results_and_rejection_reasons(spark):
    rows = [
        (
            policy_id,
            "net_benefit",
            1e308,
            capacity_percent,
            *BASE_ASSUMPTIONS.settings().values(),
        )
        for policy_id, capacity_percent in enumerate([74, 24, 125, None])
    ]
    policies_df = made_up.table(spark, "decision_policies", rows)
    results_df, rejections_df = policies.simulate(_make_campaign_df(spark), policies_df)
    assert_rows(
        results_df.select(
            "policy_id", "primary_intervention", "campaign_cost", "retained_margin"
        ),
        [
            (0, "all", 29.0, 330.75),
            (0, "dear", 19.0, 220.5),
            (0, "cheap", 10.0, 110.25),
            *((policy_id, "all", None, None) for policy_id in (1, 2, 3)),
        ],
    )
    reasons = [
        "nobody is targeted",
        "there are too few customers",
        "capacity_percent is missing",
    ]
    assert_rows(rejections_df, enumerate(reasons, start=1))
    assert (
        index_by(
            policies.sweep_policies(_make_campaign_df(spark), policies_df), "policy_id"
        )[0].selected_customers
        == 2
    )
    with pytest.raises(ValueError, match="only 4 customers"):
        simulate_campaign(_make_campaign_df(spark), 5, BASE_ASSUMPTIONS)


def test_monitoring_uses_latest_record_for_each_active_customer(spark, tmp_path):
    snapshot = [
        customer("a", **MONTHLY),
        customer("b", **MONTHLY),
        customer("c", gender=None),
    ]
    updates = [
        update(1, customer("a", **MONTHLY, **CHURNED_FIELDS), hour=2),
        update(2, customer("a"), hour=1),
        *[update(3, customer("c", **MONTHLY))] * 2,
        update(4, customer("new", **CHURNED_FIELDS)),
    ]
    tables = {
        "subscribers": [*snapshot, customer("gone", **CHURNED_FIELDS)],
        "model_terms": TERMS,
    }
    input_dir = made_up.write_tables(tmp_path, tables | {"subscriber_updates": updates})
    overall_metrics = (3, 1, 2, 2, 0.5, 1.0, 0.75, 0.6875 / 3, 1.75 / 3, 0.75)
    report_df = model_monitoring_report(spark, input_dir, f"{tmp_path}/out")
    assert_rows(
        report_df.where("attribute <> 'age_group'"),
        [
            ("all", "all", *overall_metrics),
            ("senior_citizen", "No", *overall_metrics),
            ("gender", "Female", 2, 1, 2, 1, 0.5, 1.0, 0.5, 0.3125, 0.75, 0.75),
        ],
    )
    assert read_published(tmp_path, "out/calibration").customers.sum() == 3


def test_pilot_assignment_is_balanced_and_stratified_by_intervention(
    spark, data_dir, tmp_path
):
    pilot_df = pilot_assignment(spark, data_dir, str(tmp_path))
    assignments = pilot_df.toPandas()
    is_control = assignments.arm == "control"
    for _, control_flags in is_control.groupby(assignments.primary_intervention):
        assert abs(control_flags.sum() - len(control_flags) / 2) < 1
    assert abs(assignments.customer_id.rank().corr(is_control)) < 0.1
    assert set(read_published(tmp_path, "outreach").customer_id) == set(
        assignments.customer_id[~is_control]
    )

    campaign_df = inputs.campaign(spark, data_dir).repartition(3)
    single_intervention_df = export_pilot(
        campaign_df, f"{tmp_path}/one", interventions=["support_bundle"]
    )
    assert_rows(
        single_intervention_df,
        pilot_df.where("primary_intervention = 'support_bundle'").collect(),
    )
    assert sorted(assign_arms(pilot_df.drop("arm"), seed=7).collect()) != sorted(
        pilot_df.collect()
    )
