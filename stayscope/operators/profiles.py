"""Descriptive summaries of the feature table: KPIs, churn by dimension and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from stayscope.checks import require_columns
from stayscope.functions.sql import Scalar, sql_literals, named_columns, total
from stayscope.operators.ordering import add_running_totals
from stayscope.operators.quantiles import compute_exact_quantiles
from stayscope.operators.reshape import create_constant_table, group_by_each
from stayscope.schema import (
    CATEGORICAL_PREDICTORS,
    MEASURES,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)

PROFILE_DIMENSIONS = (
    "tenure_group",
    "age_group",
    "monthly_charge_band",
    "customer_value_segment",
    "referral_group",
    "contract_risk_group",
    "descriptive_risk_segment",
    "customer_engagement_profile",
    "gender",
    "senior_citizen",
    "married",
    "dependents",
    "contract",
    "internet_type",
    "payment_method",
    "offer",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_tech_support",
    "customer_status",
    "satisfaction_score",
)

# A KLL sketch of this size has a rank error of at most about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384


def churn_aggregates() -> list[Column]:
    """Return aggregate expressions for ``customers``, ``churned_customers`` and ``churn_rate``."""
    return named_columns(
        customers="count(*)",
        churned_customers="sum(churn_flag)",
        churn_rate="sum(churn_flag) / count(*)",
    )


def compute_kpis(features: DataFrame) -> DataFrame:
    """Compute the fourteen headline KPIs and reconcile customer statuses with churn labels.

    ``statuses_reconcile`` is true when the stayed and joined counts sum to the non-churned count.
    Established retention excludes new customers, who have not yet had a chance to churn.
    """
    kpis = features.select(
        *named_columns(
            total_customers="count(*)",
            churned_customers="count_if(churn_flag = 1)",
            not_churned_customers="count_if(churn_flag = 0)",
            stayed_customers="count_if(customer_status = 'Stayed')",
            joined_customers="count_if(customer_status = 'Joined')",
            churn_rate="try_divide(churned_customers, total_customers)",
            non_churn_rate="try_divide(not_churned_customers, total_customers)",
            established_retention_rate=(
                "try_divide(stayed_customers, stayed_customers + churned_customers)"
            ),
            avg_monthly_charge="avg(monthly_charge)",
            avg_tenure="avg(tenure_in_months)",
            avg_cltv="avg(cltv)",
            churned_revenue=total("total_revenue", "churn_flag = 1"),
            churned_monthly_charge=total("monthly_charge", "churn_flag = 1"),
            churned_cltv=total("cltv", "churn_flag = 1"),
        )
    )
    return kpis.withColumn(
        "statuses_reconcile",
        expr("stayed_customers + joined_customers = not_churned_customers"),
    )


def summarize_churn(
    features: DataFrame, dimension: str, order: Sequence[Scalar] | None = None
) -> DataFrame:
    """Aggregate churn by one dimension and add a chart label. Nulls form their own group.

    Groups are sorted by ``order`` with unlisted values last, or by descending churn rate if no
    order is given.
    """
    require_columns(features, [dimension, "churn_flag"], "a churn summary")
    summary = (
        features.groupBy(dimension)
        .agg(*churn_aggregates())
        .withColumn(
            "churn_rate_label", expr("concat(bround(100 * churn_rate, 1), '%')")
        )
    )
    if not order:
        return summary.orderBy(desc("churn_rate"), dimension)
    sort_key = expr(
        f"nullif(array_position(array({sql_literals(order)}), `{dimension}`), 0)"
    )
    return summary.orderBy(sort_key.asc_nulls_last(), dimension)


def summarize_churn_by_dimensions(
    features: DataFrame, dimensions: Sequence[str] = PROFILE_DIMENSIONS
) -> DataFrame:
    """Aggregate churn by each dimension in a single scan, returning a long-format table."""
    require_columns(features, [*dimensions, "churn_flag"], "a churn profile")
    return group_by_each(
        features,
        dimensions,
        "string",
        churn_aggregates(),
        name="dimension",
        value="segment",
    )


def departure_reasons(features: DataFrame) -> DataFrame:
    """Rank churn categories and reasons by their share of total churn."""
    churned = features.filter("churn_flag = 1").selectExpr(
        "churn_category AS category", "churn_reason AS reason"
    )
    counts = group_by_each(
        churned,
        churned.columns,
        "string",
        named_columns(customers="count(*)"),
        name="kind",
        value="label",
    )
    # Reasons are free text, so their cardinality can approach the number of customers.
    ranked = add_running_totals(
        counts.withColumn("labels", lit(1)),
        [desc("customers"), "label"],
        ["customers", "labels"],
        ["kind"],
    )
    return ranked.selectExpr(
        *counts.columns,
        "customers / total_customers AS share_of_churn",
        "running_labels AS label_rank",
    )


def compute_commercial_means(features: DataFrame) -> DataFrame:
    """Compute average charges, tenure, revenue and lifetime value for each churn outcome."""
    return features.groupBy("churn_flag").agg(
        *named_columns(
            customers="count(*)",
            avg_monthly_charge="avg(monthly_charge)",
            avg_tenure="avg(tenure_in_months)",
            avg_total_revenue="avg(total_revenue)",
            avg_cltv="avg(cltv)",
            avg_revenue_per_month="avg(avg_revenue_per_tenure_month)",
        )
    )


def compute_five_number_summary(features: DataFrame, column: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of ``column`` for each churn outcome."""
    probabilities = {"minimum": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1}
    summary = compute_exact_quantiles(
        features, [column], probabilities, within=["churn_flag"]
    )
    return summary.selectExpr("churn_flag", "n AS customers", *probabilities)


def compute_approximate_quantiles(
    features: DataFrame,
    columns: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate each column's quantiles for churned, non-churned and all customers.

    Each value is added to one KLL sketch; the overall sketch merges the two per-outcome sketches.
    """
    sketch_exprs = {
        c: f"kll_sketch_agg_double(double({c}), {QUANTILE_SKETCH_SIZE})"
        for c in columns
    }
    outcomes_sql = "explode(array(if(churn_flag = 1, 'churned', 'not_churned'), 'all'))"
    merged_sketches = (
        features.groupBy("churn_flag")
        .agg(*named_columns(**sketch_exprs))
        .unpivot("churn_flag", list(columns), "feature", "part")
        .withColumn("outcome", expr(outcomes_sql))
        .groupBy("feature", "outcome")
        .agg(
            *named_columns(sketch=f"kll_merge_agg_double(part, {QUANTILE_SKETCH_SIZE})")
        )
        .withColumn("value_count", expr("kll_sketch_get_n_double(sketch)"))
        .filter("value_count > 0")
    )
    quantile_entries = (
        f"{p}, kll_sketch_get_quantile_double(sketch, {p} / 100)" for p in percentiles
    )
    return merged_sketches.selectExpr(
        "*",
        f"explode(map({', '.join(quantile_entries)})) AS (quantile_percent, quantile_value)",
    ).select("feature", "outcome", "quantile_percent", "value_count", "quantile_value")


def mode_sql(label_column: str, count_column: str) -> str:
    """Build a SQL aggregate for the non-null mode from value counts; ties use the lowest label."""
    return f"(min(struct(-{count_column}, {label_column} AS label)) FILTER (WHERE {label_column} IS NOT NULL)).label"


def compute_typical_predictors(features: DataFrame) -> DataFrame:
    """Compute the median of each numeric predictor and the mode of each categorical predictor."""
    medians = compute_exact_quantiles(
        features, NUMERIC_PREDICTORS, {"default_number": 0.5}
    ).drop("n")
    modes = (
        group_by_each(
            features, CATEGORICAL_PREDICTORS, "string", named_columns(n="count(*)")
        )
        .groupBy("feature")
        .agg(*named_columns(default_label=mode_sql("value", "n")))
    )
    predictors = create_constant_table(
        features.sparkSession, zip(PREDICTORS), "feature string"
    )
    predictor_defaults = medians.unionByName(modes, allowMissingColumns=True)
    return predictors.join(broadcast(predictor_defaults), "feature", "left")
