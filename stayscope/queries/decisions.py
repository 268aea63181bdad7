"""Queries that select customers to contact under budget and capacity constraints."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import decisions, policies
from stayscope.operators.decisions import DEFAULT_POLICY, Policy
from stayscope.operators.economics import (
    CUSTOMER_VALUE_FORMULAS,
    VALUE_INPUT_COLUMNS,
    add_expected_values,
)
from stayscope.plans.retention import export_action_plan
from stayscope.queries import inputs
from stayscope.sources.outputs import publish, publish_and_read_first
from stayscope.sources.tables import read_table
from stayscope.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)

BUDGET_PER_CANDIDATE = 8


def _load_candidates(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    campaign_df = inputs.campaign(spark, data_dir, keep)
    return materialize(
        campaign_df.select(*VALUE_INPUT_COLUMNS, "primary_intervention", *keep)
    )


def decision_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected saves, margin, cost and ROI for each campaign customer."""
    return add_expected_values(inputs.campaign(spark, data_dir)).select(
        "customer_id", *CUSTOMER_VALUE_FORMULAS
    )


def decision_ranking(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each campaign customer's rank and outcome (selected, or the exclusion reason)."""
    output_columns = ("expected_cost", "expected_net_benefit", "outcome")
    decisions_df = decisions.decide(_load_candidates(spark, data_dir), policy)
    ranked_df = decisions.rank(
        decisions_df.select(*decisions.RANK_ORDER, *output_columns)
    )
    return ranked_df.select("customer_id", "rank_position", *output_columns)


def decision_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return totals for the selected customers and exclusion counts by reason."""
    return decisions.summarize(
        decisions.decide(_load_candidates(spark, data_dir), policy)
    )


def scaled_contact_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the contact list for a budget of $8 per candidate and 50% capacity."""
    candidates_df = _load_candidates(spark, data_dir)
    candidate_count = candidates_df.count()
    decisions_df = decisions.decide(
        candidates_df,
        Policy(BUDGET_PER_CANDIDATE * candidate_count, candidate_count // 2),
    )
    contacts_df = decisions.contact_list(decisions_df).select(
        "customer_id",
        "decision_rank",
        "decision_category",
        "primary_intervention",
        "expected_cost",
        "cumulative_cost",
        "expected_net_benefit",
    )
    return publish_and_read_first(
        output_dir or new_scratch_path(spark, "contacts"), contact_list=contacts_df
    )


def decision_sensitivity(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize how the selection changes under a lower and a higher save rate."""
    return decisions.compute_save_rate_sensitivity(
        _load_candidates(spark, data_dir), policy
    )


def decision_policy_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the selection per policy and publish policy validation errors to ``refusals``."""
    policies_df = read_table(spark, data_dir, "decision_policies")
    output_path = output_dir or new_scratch_path(spark, "policies")
    publish(output_path, csv={"refusals": policies.refusals(policies_df)})
    log.info("the reasons for refused policies are in %s/refusals", output_path)
    return policies.sweep_policies(_load_candidates(spark, data_dir), policies_df)


def selection_governance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the policy's selection rates by gender and senior status."""
    attributes = ("gender", "senior_citizen")
    decisions_df = decisions.decide(
        _load_candidates(spark, data_dir, attributes), policy
    )
    return decisions.compute_selection_rates(decisions_df, attributes)


def anonymous_top_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top 25 customers on the contact list with identifiers removed."""
    segment_columns = ("customer_value_segment", "descriptive_risk_segment")
    decisions_df = decisions.decide(
        _load_candidates(spark, data_dir, segment_columns), policy
    )
    return decisions.get_anonymized_candidates(decisions.contact_list(decisions_df))


def decision_plan_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish and return the action plan per intervention, without customer identifiers."""
    output_path = output_dir or new_scratch_path(spark, "plan")
    return export_action_plan(_load_candidates(spark, data_dir), output_path, policy)
