"""Jobs that build historical tables from the snapshot and its update feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lag, struct

from stayscope.checks import expect
from stayscope.operators.history import build_change_history
from stayscope.operators.ordering import small_table_window
from stayscope.operators.revenue import (
    count_invalid_amounts,
    build_revenue_bridge,
    aggregate_revenue_periods,
)
from stayscope.sources.outputs import publish, publish_and_read_first
from stayscope.storage import materialize


def export_history(
    snapshot: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the ``history`` of all customers, with every column of every version.

    Updates with a null ``customer_id`` are deduplicated and written to ``quarantine``.
    """
    history = build_change_history(snapshot, updates)
    quarantined = updates.filter("customer_id IS NULL").dropDuplicates(["update_id"])
    return publish_and_read_first(output_dir, history=history, quarantine=quarantined)


def check_bridge(bridge: DataFrame) -> None:
    """Fail unless every month balances to the cent and opens as the month before it closed."""
    previous_month = lag(struct("*")).over(small_table_window("month_start"))
    expect(
        bridge.withColumn("before", previous_month),
        "the revenue bridge",
        {
            "every month balances": """every(closing_revenue <=>
                opening_revenue + gained_revenue + upgrades - downgrades - lost_revenue)""",
            "every month opens with the last close": """every(
                opening_revenue = before.closing_revenue
                AND opening_customers = before.closing_customers
                AND month_start = add_months(before.month_start, 1))""",
        },
    )


def export_revenue_bridge(
    snapshot: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Validate, write and return the ``bridge`` that breaks down each month's change in revenue.

    Revenue is the total monthly charge of customers recorded as not churned.
    The ``report`` counts the null or oversized charges that were treated as 0.
    """
    revenue_periods = aggregate_revenue_periods(snapshot, updates)
    bridge = materialize(build_revenue_bridge(revenue_periods))
    check_bridge(bridge)
    publish(output_dir, json={"report": count_invalid_amounts(revenue_periods)})
    return publish_and_read_first(output_dir, bridge=bridge)
