"""Expected campaign costs and returns under stated assumptions.

The results are scenarios, not forecasts: the incremental save rate is an input here, and only a
controlled pilot can measure it.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from stayscope.checks import require_columns
from stayscope.functions.sql import case_when, literal, named_columns, total
from stayscope.operators.ordering import take_top_rows, small_table_window
from stayscope.operators.reshape import cross_join_settings

RATE_ASSUMPTIONS = (
    "reach_rate",
    "acceptance_rate",
    "incremental_save_rate",
    "gross_margin_rate",
)


@dataclass(frozen=True)
class Assumptions:
    """The seven planning assumptions. The defaults are the base scenario."""

    reach_rate: float = 0.75
    acceptance_rate: float = 0.5
    incremental_save_rate: float = 0.35
    retention_horizon_months: float = 12.0
    gross_margin_rate: float = 0.7
    contact_cost_per_target: float = 4.0
    offer_cost_multiplier: float = 1.0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not 0 <= value < math.inf:
                raise ValueError(
                    f"{name} must be finite and not negative, but is {value}"
                )
            if name in RATE_ASSUMPTIONS and value > 1:
                raise ValueError(f"{name} is a share and cannot be {value}")
        if self.retention_horizon_months == 0:
            raise ValueError("retention_horizon_months must be positive")

    def settings(self) -> dict[str, float]:
        return {name: float(value) for name, value in asdict(self).items()}


BASE_ASSUMPTIONS = Assumptions()

# The planning scenarios: reach, acceptance, save rate, horizon in months and offer multiplier.
SCENARIOS = {
    "Conservative": Assumptions(0.6, 0.35, 0.25, 6, offer_cost_multiplier=1.2),
    "Base": BASE_ASSUMPTIONS,
    "Optimistic": Assumptions(0.85, 0.65, 0.5, 18, offer_cost_multiplier=0.9),
}
ACCEPTANCE_PERCENTS = (30, 40, 50, 60, 70)
SAVE_PERCENTS = (15, 25, 35, 45, 55)

OUTCOME_COLUMNS = (
    "customers",
    "expected_churners",
    "expected_saves",
    "campaign_cost",
    "retained_margin",
    "net_benefit",
    "roi",
)

_TAKE_UP_RATE = "(reach_rate * acceptance_rate)"
_MARGIN_PER_MONTHLY_DOLLAR = "retention_horizon_months * gross_margin_rate"

# Campaign results are linear in these sums, so customers are read once for any number of scenarios.
_SUM_EXPRESSIONS = {
    "customers": "1L",
    "expected_churners": "predicted_churn_probability",
    "monthly_charge_exposure": "monthly_charge",
    "risk_weighted_exposure": "predicted_churn_probability * monthly_charge",
    "listed_offer_cost": "base_offer_cost",
}
_RESULT_FORMULAS = {
    "expected_reached": "customers * reach_rate",
    "expected_acceptors": f"customers * {_TAKE_UP_RATE}",
    "expected_saves": f"expected_churners * {_TAKE_UP_RATE} * incremental_save_rate",
    "contact_cost": "customers * contact_cost_per_target",
    "offer_cost": f"listed_offer_cost * {_TAKE_UP_RATE} * offer_cost_multiplier",
    "campaign_cost": "contact_cost + offer_cost",
    "retained_margin": (
        f"risk_weighted_exposure * {_TAKE_UP_RATE} * incremental_save_rate"
        f" * {_MARGIN_PER_MONTHLY_DOLLAR}"
    ),
    "net_benefit": "retained_margin - campaign_cost",
    "roi": "try_divide(net_benefit, campaign_cost)",
    "cost_per_save": "try_divide(campaign_cost, expected_saves)",
}

# Customers are ranked on these doubles, so the order of floating-point operations must not change.
CUSTOMER_VALUE_FORMULAS = {
    "expected_saves": f"predicted_churn_probability * {_TAKE_UP_RATE} * incremental_save_rate",
    "expected_margin": (
        f"expected_saves * coalesce(monthly_charge, 0D) * {_MARGIN_PER_MONTHLY_DOLLAR}"
    ),
    "expected_offer_cost": f"base_offer_cost * {_TAKE_UP_RATE} * offer_cost_multiplier",
    "expected_cost": "contact_cost_per_target + expected_offer_cost",
    "expected_net_benefit": "expected_margin - expected_cost",
    "expected_roi": "try_divide(expected_net_benefit, expected_cost)",
    "save_efficiency": "try_divide(expected_saves, expected_cost)",
    "economically_eligible": "expected_net_benefit > 0",
}
VALUE_INPUT_COLUMNS = (
    "customer_id",
    "predicted_churn_probability",
    "monthly_charge",
    "base_offer_cost",
)


def _build_sum_aggregates(**extra_sums: str) -> list[Column]:
    return named_columns(
        **{name: total(expr) for name, expr in (_SUM_EXPRESSIONS | extra_sums).items()}
    )


def _apply_assumptions(
    df: DataFrame, assumptions: Assumptions, formulas: Mapping[str, str]
) -> DataFrame:
    settings = {name: literal(value) for name, value in assumptions.settings().items()}
    return df.select("*", *named_columns(**settings)).select(
        *df.columns, *named_columns(**formulas)
    )


def add_expected_values(
    campaign: DataFrame, assumptions: Assumptions = BASE_ASSUMPTIONS
) -> DataFrame:
    """Add each campaign customer's expected saves, margin, cost and return."""
    require_columns(campaign, VALUE_INPUT_COLUMNS, "valuing a campaign")
    return _apply_assumptions(
        campaign.drop(*CUSTOMER_VALUE_FORMULAS), assumptions, CUSTOMER_VALUE_FORMULAS
    )


def scenario_results(
    campaign: DataFrame, scenarios: Mapping[str, Assumptions] = SCENARIOS
) -> DataFrame:
    """Return one row per scenario with the overall campaign results and the assumptions used."""
    settings = (
        {"scenario": name, **assumptions.settings()}
        for name, assumptions in scenarios.items()
    )
    return cross_join_settings(
        campaign.select(*_build_sum_aggregates()), settings
    ).select(
        "scenario",
        "customers",
        "expected_churners",
        *named_columns(**_RESULT_FORMULAS),
        *BASE_ASSUMPTIONS.settings(),
    )


def scenario_measures(results: DataFrame) -> DataFrame:
    """Unpivot the cost, margin and net benefit of ``scenario_results`` to long format for charts."""
    measures = ["campaign_cost", "retained_margin", "net_benefit"]
    return results.unpivot("scenario", measures, "measure", "amount")


def build_sensitivity_grid(
    campaign: DataFrame, assumptions: Assumptions = BASE_ASSUMPTIONS
) -> DataFrame:
    """Compute results for each pair of acceptance and save rates, the two least certain inputs."""
    settings = (
        {
            "acceptance_percent": acceptance_pct,
            "save_percent": save_pct,
            **replace(
                assumptions,
                acceptance_rate=acceptance_pct / 100,
                incremental_save_rate=save_pct / 100,
            ).settings(),
        }
        for acceptance_pct, save_pct in product(ACCEPTANCE_PERCENTS, SAVE_PERCENTS)
    )
    return cross_join_settings(
        campaign.select(*_build_sum_aggregates()), settings
    ).select("acceptance_percent", "save_percent", *named_columns(**_RESULT_FORMULAS))


def pivot_net_benefit(grid: DataFrame) -> DataFrame:
    """Pivot ``build_sensitivity_grid`` output to a row per save rate and a column per acceptance rate."""
    pivot_exprs = {
        f"accept_{percent}": f"max(net_benefit) FILTER (WHERE acceptance_percent = {percent})"
        for percent in ACCEPTANCE_PERCENTS
    }
    return grid.groupBy("save_percent").agg(*named_columns(**pivot_exprs))


def summarize_interventions(
    campaign: DataFrame, assumptions: Assumptions = BASE_ASSUMPTIONS
) -> DataFrame:
    """Summarize results per intervention, ranked by net benefit, with lifetime value if available."""
    extra_sums = {"total_cltv": "cltv"} if "cltv" in campaign.columns else {}
    sums = campaign.groupBy("primary_intervention").agg(
        *_build_sum_aggregates(**extra_sums)
    )
    benefit_rank = row_number().over(
        small_table_window(desc("net_benefit"), "primary_intervention")
    )
    return _apply_assumptions(sums, assumptions, _RESULT_FORMULAS).withColumn(
        "benefit_rank", benefit_rank
    )


def _summarize_with_total(
    campaign: DataFrame, assumptions: Assumptions, **extra_sums: str
) -> DataFrame:
    """Summarize results per intervention and add an 'all' total row, even for an empty campaign."""
    total_row = campaign.sparkSession.sql("SELECT 'all' AS primary_intervention")
    sums = (
        campaign.groupBy("primary_intervention")
        .agg(*_build_sum_aggregates(**extra_sums))
        .withColumn(
            "primary_intervention",
            F.expr("explode(array(primary_intervention, 'all'))"),
        )
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("primary_intervention")
        .agg(
            *named_columns(
                **{name: total(name) for name in _SUM_EXPRESSIONS | extra_sums}
            )
        )
    )
    return _apply_assumptions(sums, assumptions, _RESULT_FORMULAS)


def campaign_report(
    campaign: DataFrame, assumptions: Assumptions = BASE_ASSUMPTIONS
) -> DataFrame:
    """Report size, risk, exposure, lifetime value and net benefit per intervention and for 'all'."""
    return _summarize_with_total(campaign, assumptions, total_cltv="cltv").selectExpr(
        "primary_intervention",
        "customers",
        "expected_churners",
        "try_divide(expected_churners, customers) AS average_probability",
        "monthly_charge_exposure",
        "risk_weighted_exposure",
        "total_cltv",
        "net_benefit AS base_net_benefit",
    )


def summarize_top_risk(
    campaign: DataFrame, size: int = 500, assumptions: Assumptions = BASE_ASSUMPTIONS
) -> DataFrame:
    """Summarize results and intervention mix for the ``size`` highest-risk customers."""
    if size < 1:
        raise ValueError("a campaign needs at least one customer")
    top_risk = take_top_rows(
        campaign, [desc("predicted_churn_probability"), "customer_id"], size
    )
    return (
        _summarize_with_total(top_risk, assumptions)
        .filter("customers > 0")
        .selectExpr(
            "primary_intervention",
            *OUTCOME_COLUMNS,
            "monthly_charge_exposure AS monthly_revenue",
        )
    )


def summarize_top_risk_by_policy(
    ranked: DataFrame, policies: Mapping[int, tuple[int, Assumptions]]
) -> DataFrame:
    """Compute ``summarize_top_risk`` results for a few (size, assumptions) policies in one scan.

    ``ranked`` is a campaign with a ``risk_rank`` column. It is pre-aggregated into rank bands
    bounded by the policy sizes, and each policy sums the bands up to its size.
    """
    sizes = sorted({size for size, _ in policies.values()})
    band = named_columns(
        band=case_when((f"risk_rank <= {size}", size) for size in sizes)
    )
    band_totals = ranked.groupBy("primary_intervention", *band).agg(
        *_build_sum_aggregates()
    )
    settings = (
        {"policy_id": policy_id, "size": size, **assumptions.settings()}
        for policy_id, (size, assumptions) in policies.items()
    )
    return (
        cross_join_settings(band_totals, settings)
        .filter("band <= size")
        .withColumn(
            "primary_intervention",
            F.expr("explode(array(primary_intervention, 'all'))"),
        )
        .groupBy("policy_id", "primary_intervention", *BASE_ASSUMPTIONS.settings())
        .agg(*named_columns(**{name: total(name) for name in _SUM_EXPRESSIONS}))
        .select(
            "*",
            *named_columns(
                **_RESULT_FORMULAS, monthly_revenue="monthly_charge_exposure"
            ),
        )
        .select(
            "policy_id", "primary_intervention", *OUTCOME_COLUMNS, "monthly_revenue"
        )
    )
