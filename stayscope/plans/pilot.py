"""Arm assignment for the randomised pilot that measures each intervention's effect on retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayscope.checks import require_unique_customers
from stayscope.functions.sql import literal
from stayscope.modeling.splits import SEED
from stayscope.operators.campaign import INTERVENTIONS
from stayscope.operators.ordering import add_shuffled_positions
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import materialize

CONTROL_SHARE = 0.5

_CAMPAIGN_COLUMNS = (
    "customer_id",
    "primary_intervention",
    "predicted_churn_probability",
)


def assign_arms(
    campaign: DataFrame, control_share: float = CONTROL_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly assign each customer to an ``arm``, stratified by intervention.

    Each intervention's control group matches ``control_share`` to within one customer. An
    assignment depends only on the seed and the customer ids within the same intervention.
    """
    if not 0 <= control_share <= 1:
        raise ValueError(f"control_share is a share and cannot be {control_share}")
    shuffled = add_shuffled_positions(
        campaign, "customer_id", seed, ["primary_intervention"]
    )
    is_control = f"position < round(group_size * {literal(float(control_share))})"
    return shuffled.selectExpr(
        *_CAMPAIGN_COLUMNS, f"if({is_control}, 'control', 'treatment') AS arm"
    )


def export_pilot(
    campaign: DataFrame,
    output_dir: str,
    control_share: float = CONTROL_SHARE,
    seed: int = SEED,
    interventions: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return the ``assignment``, and write the ``outreach`` list for the treatment arm.

    Includes all interventions unless ``interventions`` specifies a subset.
    """
    if interventions is not None:
        if unknown := set(interventions) - {
            intervention.name for intervention in INTERVENTIONS
        }:
            raise ValueError(f"unknown interventions: {', '.join(sorted(unknown))}")
        campaign = campaign.filter(
            col("primary_intervention").isin(list(interventions))
        )
    customers = materialize(campaign.select(*_CAMPAIGN_COLUMNS))
    require_unique_customers(customers, "the pilot")
    assignment = publish_and_read_first(
        output_dir, assignment=assign_arms(customers, control_share, seed)
    )
    publish_and_read_first(
        output_dir, outreach=assignment.filter("arm = 'treatment'").drop("arm")
    )
    return assignment
