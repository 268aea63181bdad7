"""Retention campaign queries: targeting from stored scores, economics and pilot analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import economics
from stayscope.plans.pilot import export_pilot
from stayscope.plans.pilot_results import evaluate_pilot
from stayscope.plans.pilot_safety import check_guardrails, compare_groups
from stayscope.plans.pilot_tracking import evaluate_targeting, track_pilot
from stayscope.plans.retention import export_campaign, export_simulations
from stayscope.plans.rollout import plan_rollout
from stayscope.queries import inputs
from stayscope.sources.tables import read_table
from stayscope.storage import new_scratch_path

# The first day after the snapshot quarter ends.
PILOT_START = date(2024, 10, 1)


def campaign_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active high-risk customers with their segment flags and primary intervention."""
    return inputs.campaign(spark, data_dir)


def campaign_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost, saves and ROI under conservative, base and optimistic assumptions."""
    scenarios_df = economics.scenario_results(inputs.campaign(spark, data_dir))
    return scenarios_df.drop(*economics.BASE_ASSUMPTIONS.settings())


def scenario_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot cost, margin and net benefit to one row per scenario and measure."""
    return economics.scenario_measures(campaign_scenarios(spark, data_dir))


def intervention_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank interventions by expected net benefit."""
    return economics.summarize_interventions(inputs.campaign(spark, data_dir)).select(
        "primary_intervention",
        "benefit_rank",
        *economics.OUTCOME_COLUMNS,
        "cost_per_save",
        "monthly_charge_exposure",
    )


def acceptance_save_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net benefit over a 5x5 grid of acceptance and save rates."""
    grid_df = economics.build_sensitivity_grid(inputs.campaign(spark, data_dir))
    return economics.pivot_net_benefit(grid_df)


def top_risk_campaign(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Summarize campaign impact and intervention mix for the ``size`` highest-risk customers."""
    return economics.summarize_top_risk(inputs.campaign(spark, data_dir), size)


def retention_strategy_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the campaign and its reports, and return metrics per intervention."""
    return export_campaign(
        inputs.features(spark, data_dir),
        inputs.scores(spark, data_dir),
        output_dir or new_scratch_path(spark, "campaign"),
    )


def campaign_simulator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate targeting the highest-risk customers with each policy's capacity and assumptions."""
    policies_df = read_table(spark, data_dir, "decision_policies")
    output_path = output_dir or new_scratch_path(spark, "simulations")
    return export_simulations(
        inputs.campaign(spark, data_dir), policies_df, output_path
    )


def pilot_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomize customers 1:1 into treatment and control, stratified by intervention."""
    return export_pilot(
        inputs.campaign(spark, data_dir), output_dir or new_scratch_path(spark, "pilot")
    )


def pilot_lift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each piloted intervention's retention lift over control at four horizons."""
    output_path = output_dir or new_scratch_path(spark, "pilot")
    assignment_df = pilot_assignment(spark, data_dir, output_path)
    return evaluate_pilot(
        assignment_df, inputs.updates(spark, data_dir), PILOT_START, output_path
    )


def pilot_guardrails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether treatment increases downgrades, dropped services or satisfaction declines."""
    output_path = output_dir or new_scratch_path(spark, "pilot")
    assignment_df = pilot_assignment(spark, data_dir, output_path)
    snapshot_df = inputs.subscribers(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    return check_guardrails(
        assignment_df, snapshot_df, updates_df, PILOT_START, output_path
    )


def pilot_group_lift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare pilot lift across demographic groups and predicted risk bands."""
    output_path = output_dir or new_scratch_path(spark, "pilot")
    assignment_df = pilot_assignment(spark, data_dir, output_path)
    features_df = inputs.features(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    return compare_groups(
        assignment_df, features_df, updates_df, PILOT_START, output_path
    )


def pilot_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily retention per arm, with a sequential test that allows stopping on any day."""
    output_path = output_dir or new_scratch_path(spark, "pilot")
    assignment_df = pilot_assignment(spark, data_dir, output_path)
    return track_pilot(
        assignment_df, inputs.updates(spark, data_dir), PILOT_START, output_path
    )


def pilot_targeting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate customers saved by risk-based targeting compared with random targeting."""
    output_path = output_dir or new_scratch_path(spark, "pilot")
    assignment_df = pilot_assignment(spark, data_dir, output_path)
    return evaluate_targeting(
        assignment_df, inputs.updates(spark, data_dir), PILOT_START, output_path
    )


def pilot_rollout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend interventions to scale, stop or test further, valued using measured pilot lift."""
    output_path = output_dir or new_scratch_path(spark, "pilot")
    lift_df = pilot_lift(spark, data_dir, output_path)
    return plan_rollout(inputs.campaign(spark, data_dir), lift_df, output_path)
