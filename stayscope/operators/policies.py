"""Validation and comparison of campaign policies defined in a policy table."""

import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, explode, lit

from stayscope.checks import require_columns
from stayscope.functions.sql import case_when, sql_literals, named_columns
from stayscope.operators.decisions import (
    OBJECTIVES,
    SUMMARY_AGGREGATES,
    Policy,
    summarize_policies,
)
from stayscope.operators.economics import (
    BASE_ASSUMPTIONS,
    OUTCOME_COLUMNS,
    RATE_ASSUMPTIONS,
    VALUE_INPUT_COLUMNS,
    Assumptions,
    summarize_top_risk_by_policy,
)
from stayscope.operators.ordering import add_row_numbers
from stayscope.operators.reshape import create_constant_table, union_tables
from stayscope.storage import materialize

NUMERIC_SETTINGS = (
    "budget_per_candidate",
    "capacity_percent",
    *BASE_ASSUMPTIONS.settings(),
)

# Policies in a batch share every scan, at the cost of replicating the campaign rows per policy.
POLICIES_PER_BATCH = 16


def _add_validation_errors(
    policies: DataFrame, numbers: Sequence[str], *rules: tuple[str, str]
) -> DataFrame:
    """Check the ``numbers`` columns and any extra ``rules``; add ``problems`` and ``is_valid``."""
    require_columns(policies, ["policy_id", *numbers], "a policy table")
    error_exprs = [case_when([rule]) for rule in rules]
    for column in numbers:
        checks = [("IS NULL", "is missing"), ("< 0", "is negative")]
        if column in RATE_ASSUMPTIONS:
            checks.append(("> 1", "exceeds 1"))
        if column == "retention_horizon_months":
            checks.append(("= 0", "is zero"))
        error_exprs.append(
            case_when(
                (f"{column} {condition}", f"{column} {message}")
                for condition, message in checks
            )
        )
    return policies.selectExpr(
        "*",
        f"array_compact(array({', '.join(error_exprs)})) AS problems",
        "size(problems) = 0 AS is_valid",
    )


def validate_policies(policies: DataFrame) -> DataFrame:
    """Add a ``problems`` array of validation errors and ``is_valid``, true when it is empty."""
    require_columns(policies, ["objective"], "a policy table")
    is_unknown_objective = f"(objective IN ({sql_literals(OBJECTIVES)})) IS NOT TRUE"
    return _add_validation_errors(
        policies, NUMERIC_SETTINGS, (is_unknown_objective, "objective is unknown")
    )


def refusals(policies: DataFrame) -> DataFrame:
    """Return one row per invalid policy and validation error."""
    return validate_policies(policies).select(
        "policy_id", explode("problems").alias("reason")
    )


def _iter_policy_batches(policies: DataFrame) -> Iterator[list[Row]]:
    """Collect policies to the driver in batches, using keyset pagination on ``policy_id``."""
    remaining = policies
    while batch := remaining.orderBy("policy_id").take(POLICIES_PER_BATCH):
        yield batch
        remaining = policies.filter(col("policy_id") > batch[-1].policy_id)


def _compute_capacity(policy_row: Row, candidates: int) -> int:
    return int(candidates * policy_row.capacity_percent // 100)


def _parse_assumptions(policy_row: Row) -> Assumptions:
    return Assumptions(
        **{name: policy_row[name] for name in BASE_ASSUMPTIONS.settings()}
    )


def _build_policy(policy_row: Row, candidates: int) -> Policy:
    budget = min(candidates * policy_row.budget_per_candidate, sys.float_info.max)
    return Policy(
        budget,
        _compute_capacity(policy_row, candidates),
        policy_row.objective,
        _parse_assumptions(policy_row),
    )


def sweep_policies(campaign: DataFrame, policies: DataFrame) -> DataFrame:
    """Summarize the exact customer selection for each valid policy; invalid ones get null metrics.

    Budgets and capacities are specified relative to the campaign size. Policies are processed in
    batches, so a larger policy table increases runtime but not memory use.
    """
    candidates = campaign.count()
    validated = validate_policies(policies)
    metric_types = {
        name: "bigint" if name.endswith("_customers") else "double"
        for name in SUMMARY_AGGREGATES
    }
    null_metrics = (
        f"{data_type}(NULL) AS {name}" for name, data_type in metric_types.items()
    )
    results = [
        validated.filter("NOT is_valid").selectExpr(
            "policy_id", "is_valid", *null_metrics
        )
    ]
    for batch in _iter_policy_batches(validated.filter("is_valid")):
        labels = create_constant_table(
            campaign.sparkSession,
            ((plan_index, row.policy_id, True) for plan_index, row in enumerate(batch)),
            "plan int, policy_id bigint, is_valid boolean",
        )
        batch_policies = [_build_policy(row, candidates) for row in batch]
        results.append(
            materialize(summarize_policies(campaign, batch_policies, labels))
        )
    return union_tables(results)


def simulate(campaign: DataFrame, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Simulate contacting the highest-risk customers up to each policy's capacity.

    Returns the results and the validation errors. Results have one row per policy and intervention
    plus an 'all' row, whose metrics are null for invalid policies. Objectives and budgets are
    ignored. The campaign is ranked only once.
    """
    risk_order = [desc("predicted_churn_probability"), "customer_id"]
    customers = campaign.select(*VALUE_INPUT_COLUMNS, "primary_intervention")
    ranked = materialize(add_row_numbers(customers, risk_order, "risk_rank"))
    candidates = ranked.count()
    validated = _add_validation_errors(
        policies,
        ["capacity_percent", *BASE_ASSUMPTIONS.settings()],
        (f"double(capacity_percent) * {candidates} < 100", "nobody is targeted"),
        (
            f"(double(capacity_percent) - 100) * {candidates} >= 100",
            "there are too few customers",
        ),
    )
    null_metrics = {
        name: "double(NULL)" for name in (*OUTCOME_COLUMNS, "monthly_revenue")
    }
    invalid_results = validated.filter("NOT is_valid").select(
        "policy_id",
        *named_columns(primary_intervention="'all'", is_valid="false"),
        *named_columns(**null_metrics | {"customers": "bigint(NULL)"}),
    )
    results = [invalid_results]
    for batch in _iter_policy_batches(validated.filter("is_valid")):
        settings_by_policy = {
            row.policy_id: (_compute_capacity(row, candidates), _parse_assumptions(row))
            for row in batch
        }
        batch_results = summarize_top_risk_by_policy(
            ranked, settings_by_policy
        ).withColumn("is_valid", lit(True))
        results.append(materialize(batch_results))
    return union_tables(results), validated.select(
        "policy_id", explode("problems").alias("reason")
    )
