"""Dashboard filters. Values within a condition are combined with OR, and conditions with AND."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod

from stayscope.checks import require_columns
from stayscope.functions.sql import (
    Scalar,
    case_when,
    literal,
    sql_literals,
    named_columns,
    total,
)
from stayscope.operators.ordering import add_row_numbers
from stayscope.operators.reshape import group_by_each, add_summary_columns

FILTER_FIELDS = (
    "gender",
    "contract",
    "internet_type",
    "tenure_group",
    "age_group",
    "premium_tech_support",
    "customer_status",
)
COMPARISON_DIMENSIONS = (
    "contract",
    "tenure_group",
    "internet_type",
    "age_group",
    "payment_method",
    "customer_engagement_profile",
)
SALT_BUCKETS = 32


def filter_customers(
    features: DataFrame, choices: Mapping[str, Sequence[Scalar]]
) -> DataFrame:
    """Apply an ad-hoc filter. Fields with no choices are unrestricted; unknown fields raise an error."""
    require_columns(features, choices, "the filter")
    conditions = [
        f"`{field}` IN ({sql_literals(values)})"
        for field, values in choices.items()
        if values
    ]
    return features.filter(" AND ".join(conditions) or "true")


def filter_customers_with_kpis(
    features: DataFrame, choices: Mapping[str, Sequence[Scalar]]
) -> DataFrame:
    """Return the customers matching an ad-hoc filter, with the selection's KPIs on every row."""
    selected = filter_customers(features, choices).select(
        "customer_id", "churn_flag", "tenure_in_months", "monthly_charge"
    )
    kpis = named_columns(
        customers="count(*)",
        churn_rate="avg(churn_flag)",
        avg_tenure="avg(tenure_in_months)",
        avg_monthly_charge="avg(monthly_charge)",
    )
    return add_summary_columns(selected, selected.select(*kpis))


def _pivot_filter_conditions(conditions: DataFrame) -> DataFrame:
    """Pivot to one row per saved filter with the accepted values per field; null means unrestricted."""

    def collect_choices(field: str) -> str:
        return f"collect_set(choices) FILTER (WHERE field = {literal(field)} AND size(choices) > 0)"

    def intersect_arrays(arrays: str) -> str:
        return f"aggregate({arrays}, get({arrays}, 0), (common, one) -> array_intersect(common, one))"

    pivoted = conditions.groupBy("filter_id").agg(
        *named_columns(
            is_valid=f"every(field IN ({sql_literals(FILTER_FIELDS)}))",
            **{field: collect_choices(field) for field in FILTER_FIELDS},
        )
    )
    accepted_exprs = {
        f"accepted_{field}": intersect_arrays(field) for field in FILTER_FIELDS
    }
    return pivoted.select("filter_id", "is_valid", *named_columns(**accepted_exprs))


def _match(customer_groups: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Join pre-aggregated customer groups to the valid filters they match.

    Each filter is indexed by the accepted values of its first restricted field, or by a wildcard
    key if it is unrestricted. This allows an equi-join on ``(slot, choice)``. The join key can be
    heavily skewed, so the groups are salted and the index is replicated across all salt buckets.
    """
    slot_cases = (
        (f"accepted_{f} IS NOT NULL", slot) for slot, f in enumerate(FILTER_FIELDS)
    )
    accepted_cols = ", ".join(f"accepted_{field}" for field in FILTER_FIELDS)
    filter_index = saved_filters.filter("is_valid").selectExpr(
        "*",
        f"{case_when(slot_cases, len(FILTER_FIELDS))} AS slot",
        f"explode(coalesce({accepted_cols}, array(''))) AS choice",
    )
    keyed = customer_groups.selectExpr(
        "*", f"posexplode(array({', '.join(FILTER_FIELDS)}, '')) AS (slot, choice)"
    )
    predicates = (
        f"(accepted_{f} IS NULL OR array_contains(accepted_{f}, {f}))"
        for f in FILTER_FIELDS
    )
    salted = keyed.withColumn("salt", pmod(F.hash(*FILTER_FIELDS), lit(SALT_BUCKETS)))
    replicated_index = filter_index.withColumn(
        "salt", expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated_index, ["slot", "choice", "salt"]).filter(
        " AND ".join(predicates)
    )


def compute_filter_kpis(features: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute customer count, churn rate, mean tenure and mean charge for every saved filter.

    ``conditions`` has columns ``filter_id, field, choices``. Customers are scanned once and
    pre-aggregated by the filter fields, so additional filters add almost no work.
    """
    saved_filters = _pivot_filter_conditions(conditions)
    customer_groups = features.groupBy(*FILTER_FIELDS).agg(
        *named_columns(
            size="count(*)",
            churned="sum(churn_flag)",
            tenure="sum(tenure_in_months)",
            tenures="count(tenure_in_months)",
            charge="sum(monthly_charge)",
            charges="count(monthly_charge)",
        )
    )
    return (
        _match(customer_groups, saved_filters)
        .unionByName(
            saved_filters.select("filter_id", "is_valid"), allowMissingColumns=True
        )
        .groupBy("filter_id", "is_valid")
        .agg(
            *named_columns(
                customers=f"if(is_valid, {total('size')}, NULL)",
                churn_rate="try_divide(sum(churned), sum(size))",
                avg_tenure="try_divide(sum(tenure), sum(tenures))",
                avg_monthly_charge="try_divide(sum(charge), sum(charges))",
            )
        )
    )


def _rank_segments(
    counts: DataFrame, dimensions: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    segments = group_by_each(
        counts,
        dimensions,
        "string",
        named_columns(customers="sum(size)", churn_rate="sum(churned) / sum(size)"),
        name="dimension",
        value="segment",
        within=group_by,
    ).filter("segment IS NOT NULL")
    order_by = [desc("churn_rate"), "segment"]
    ranked = add_row_numbers(segments, order_by, "rate_rank", [*group_by, "dimension"])
    return ranked.withColumn("rate_rank", col("rate_rank").cast("int"))


def compare_selection(
    features: DataFrame,
    choices: Mapping[str, Sequence[Scalar]],
    dimensions: Sequence[str] = COMPARISON_DIMENSIONS,
) -> DataFrame:
    """Rank each dimension's segments by churn rate for the customers matching an ad-hoc filter."""
    require_columns(features, dimensions, "the comparison")
    selected = filter_customers(features, choices)
    counts = selected.select(
        *dimensions, *named_columns(size="1", churned="churn_flag")
    )
    return _rank_segments(counts, dimensions, [])


def compare_within_filters(
    features: DataFrame,
    conditions: DataFrame,
    dimensions: Sequence[str] = COMPARISON_DIMENSIONS,
) -> DataFrame:
    """Rank customer segments by churn rate within each saved filter and dimension."""
    customer_groups = features.groupBy(
        *dict.fromkeys([*FILTER_FIELDS, *dimensions])
    ).agg(*named_columns(size="count(*)", churned="sum(churn_flag)"))
    return _rank_segments(
        _match(customer_groups, _pivot_filter_conditions(conditions)),
        dimensions,
        ["filter_id"],
    )
