"""Build a costed retention campaign from scores, and export its action plan and contact list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stayscope.checks import (
    expect,
    require_unique_customers,
    require_no_customer_ids,
    require_columns,
)
from stayscope.functions.sql import literal, named_columns
from stayscope.operators import decisions, economics
from stayscope.operators.admission import UNITS_PER_DOLLAR
from stayscope.operators.campaign import (
    assign_interventions,
    build_intervention_catalogue,
)
from stayscope.operators.decisions import DEFAULT_POLICY, Policy
from stayscope.operators.policies import simulate
from stayscope.operators.reshape import cross_join_settings, add_summary_columns
from stayscope.operators.scores import HIGH_RISK_THRESHOLD, attach_scores
from stayscope.sources.outputs import publish, publish_and_read_first
from stayscope.storage import materialize, materialize_all

# Columns passed through to the stored campaign for downstream reports and audits.
CAMPAIGN_CONTEXT = (
    "cltv",
    "customer_value_segment",
    "descriptive_risk_segment",
    "gender",
    "senior_citizen",
)
CAVEAT = "Every amount follows from assumptions. Pilot against a control group before trusting it."


def export_campaign(
    features: DataFrame,
    scores: DataFrame,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
    expected_size: int | None = None,
) -> DataFrame:
    """Write the ``campaign``, its scenarios, interventions, sensitivity, catalogue and report.

    ``scores`` must have at most one ``probability`` per ``customer_id``; deduplicate a score
    history with ``get_latest_scores`` first. Also raises if ``expected_size`` is given and the
    campaign's row count differs. Returns campaign metrics per intervention and for 'all'.
    """
    scored = attach_scores(features, scores)
    campaign = materialize(
        assign_interventions(scored, threshold, keep=CAMPAIGN_CONTEXT)
    )
    require_unique_customers(campaign, "the campaign", expected_size)

    metrics, scenarios = materialize_all(
        campaign, economics.campaign_report, economics.scenario_results
    )
    catalogue = build_intervention_catalogue(features.sparkSession)
    interventions = economics.summarize_interventions(campaign).join(
        catalogue, "primary_intervention"
    )
    counts_sql = "map_from_entries(sort_array(collect_list(struct(primary_intervention, customers))))"
    report = add_summary_columns(
        metrics.filter("primary_intervention = 'all'").drop("primary_intervention"),
        metrics.filter("primary_intervention <> 'all'").select(
            *named_columns(intervention_counts=counts_sql)
        ),
        scenarios.select(
            *named_columns(scenarios="collect_list(struct(*))", caveat=literal(CAVEAT))
        ),
    )
    publish(
        output_dir,
        parquet={"campaign": campaign},
        csv={
            "scenarios": scenarios,
            "scenario_measures": economics.scenario_measures(scenarios),
            "interventions": interventions.orderBy("benefit_rank"),
            "sensitivity": economics.build_sensitivity_grid(campaign),
            "catalogue": catalogue.orderBy("intervention_priority"),
        },
        json={"report": report},
    )
    return metrics


def simulate_campaign(
    campaign: DataFrame, size: int, assumptions: economics.Assumptions
) -> DataFrame:
    """Simulate contacting the ``size`` highest-risk customers; raise if the campaign has fewer."""
    if size > (candidate_count := campaign.count()):
        raise ValueError(f"the campaign has only {candidate_count} customers")
    return economics.summarize_top_risk(campaign, size, assumptions)


def export_simulations(
    campaign: DataFrame, policies: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return per-policy ``simulations``, and write rejection reasons to ``refusals``."""
    results, rejected = simulate(campaign, policies)
    return publish_and_read_first(output_dir, simulations=results, refusals=rejected)


def export_action_plan(
    campaign: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    contacts_dir: str | None = None,
) -> DataFrame:
    """Apply ``policy``, write the ``action_plan`` and its ``summary``, and return the plan.

    Neither output contains customer IDs, so ``output_dir`` is safe to share. The ``contact_list``
    does contain them and is written only if ``contacts_dir`` is given.
    """
    require_columns(campaign, ["primary_intervention"], "an action plan")
    decisions_df = decisions.decide(campaign, policy)
    plan, totals = materialize_all(
        decisions_df, decisions.action_plan, decisions.summarize
    )
    summary = cross_join_settings(totals, [policy.settings()])
    rounding_tolerance = f"(selected_customers + 1) / {UNITS_PER_DOLLAR}"
    expect(
        summary,
        "the selection",
        {
            "it is within capacity": "every(selected_customers <= capacity)",
            "it is within budget": f"every(expected_cost <= budget + {rounding_tolerance})",
            "it pays off": "every(selected_customers = 0 OR expected_net_benefit > 0)",
        },
    )
    require_no_customer_ids({"action_plan": plan, "summary": summary})
    sorted_plan = plan.orderBy(desc("expected_net_benefit"))
    publish(output_dir, csv={"action_plan": sorted_plan}, json={"summary": summary})
    if contacts_dir:
        publish_and_read_first(
            contacts_dir, contact_list=decisions.contact_list(decisions_df)
        )
    return plan
