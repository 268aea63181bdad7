"""The monthly bridge from opening to closing recurring revenue, exact to the cent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from stayscope.checks import require_columns
from stayscope.functions.money import AMOUNT_TYPE, cast_total, round_to_cents
from stayscope.functions.sql import named_columns, total
from stayscope.functions.times import month_of
from stayscope.operators.ordering import small_table_window
from stayscope.schema import UPDATE_ORDER
from stayscope.storage import materialize

# A record's contribution to each revenue movement. Amounts are null for inactive customers.
REVENUE_MOVEMENTS = {
    "gained_revenue": "if(before IS NULL, amount, NULL)",
    "upgrades": "if(amount > before, amount - before, NULL)",
    "downgrades": "if(amount < before, before - amount, NULL)",
    "lost_revenue": "if(amount IS NULL, before, NULL)",
}

_BILLING_COLUMNS = ("customer_id", "churn_label", "monthly_charge")


def aggregate_revenue_periods(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate month-end billing records by validity period (start month and end month).

    ``since`` is null for snapshot records and ``until`` is null for current records. Updates are first
    deduplicated to the latest per customer and month, so the number of months bounds each window partition.
    """
    require_columns(snapshot, _BILLING_COLUMNS, "the revenue bridge")
    require_columns(updates, [*_BILLING_COLUMNS, *UPDATE_ORDER], "the revenue bridge")
    billing = "struct(churn_label <=> 'No' AS active, monthly_charge AS charge)"
    month_end_records = updates.groupBy(
        "customer_id", *named_columns(since=month_of("changed_at"))
    ).agg(
        *named_columns(billing=f"max_by({billing}, struct({', '.join(UPDATE_ORDER)}))")
    )
    initial_records = snapshot.select("customer_id", *named_columns(billing=billing))
    records = month_end_records.unionByName(initial_records, allowMissingColumns=True)
    rounded_charge = round_to_cents("billing.charge")
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    return materialize(
        records.filter("customer_id IS NOT NULL")
        .withColumn(
            "amount",
            expr(f"if(billing.active, nvl({rounded_charge}, 0), NULL)").cast(
                AMOUNT_TYPE
            ),
        )
        .withColumn("before", lag("amount").over(customer_window))
        .withColumn("until", lead("since").over(customer_window))
        .groupBy("since", "until")
        .agg(
            *named_columns(
                customers="count(amount)",
                revenue="sum(amount)",
                **{
                    movement: f"sum({amount})"
                    for movement, amount in REVENUE_MOVEMENTS.items()
                },
                null_amounts="count_if(billing.active AND billing.charge IS NULL)",
                oversized_amounts=(
                    f"count_if(billing.active AND billing.charge IS NOT NULL AND {rounded_charge} IS NULL)"
                ),
            )
        )
    )


def count_invalid_amounts(periods: DataFrame) -> DataFrame:
    """Return one row counting the bridge's active records with null or overflowing amounts."""
    return periods.select(
        *named_columns(
            **{name: total(name) for name in ("null_amounts", "oversized_amounts")}
        )
    )


def build_revenue_bridge(periods: DataFrame) -> DataFrame:
    """Build one bridge row per month from the first update to the last, including months without updates.

    Opening and closing balances come from the records in effect, while movements come from comparing
    each record with the previous one. Reconciling the two is therefore an independent check.
    """
    months = periods.selectExpr(
        "sequence(min(since), max(since), INTERVAL 1 MONTH) AS months"
    )
    calendar = months.selectExpr("explode(months) AS month_start")
    period_starts = periods.selectExpr(
        "since AS month_start", "customers", "revenue", *REVENUE_MOVEMENTS
    )
    period_ends = periods.filter("until IS NOT NULL").selectExpr(
        "until AS month_start", "-customers AS customers", "-revenue AS revenue"
    )
    monthly_changes = (
        period_starts.unionByName(period_ends, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            *named_columns(
                **{
                    name: f"sum({name})"
                    for name in ("customers", "revenue", *REVENUE_MOVEMENTS)
                }
            )
        )
    )
    month_window = small_table_window("month_start")
    balances = {
        f"{prefix}_{name}": F.sum(name).over(
            month_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name in ("customers", "revenue")
        for prefix, frame_end in (("opening", -1), ("closing", 0))
    }
    amount_columns = ("opening_revenue", *REVENUE_MOVEMENTS, "closing_revenue")
    return (
        monthly_changes.withColumns(balances)
        .filter("month_start IS NOT NULL")
        .select(
            "month_start",
            *named_columns(
                **{
                    name: f"coalesce({name}, 0)"
                    for name in ("opening_customers", "closing_customers")
                }
            ),
            *named_columns(**{name: cast_total(name) for name in amount_columns}),
        )
    )
