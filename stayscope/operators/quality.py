"""Data-quality reports on raw customer records and on the tables that are joined to them."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, row_number

from stayscope.functions.sql import any_true, case_when, literal, named_columns, total
from stayscope.operators import rules
from stayscope.operators.ordering import small_table_window
from stayscope.operators.reshape import (
    group_by_each,
    union_tables,
    summarize_each,
    add_summary_columns,
)
from stayscope.schema import SNAPSHOT_COLUMNS, YES_NO_COLUMNS

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_PRECISION = 15


def _is_constant_sql(column: str) -> str:
    """Return a SQL aggregate that is true if the column has exactly one distinct value, counting null."""
    quoted = f"`{column}`"
    return f"count(*) > 0 AND count({quoted}) IN (0, count(*)) AND min({quoted}) <=> max({quoted})"


def audit_records(records: DataFrame) -> DataFrame:
    """Return a one-row summary counting rows, duplicates, null ids, columns with nulls and constant columns."""
    constant_flags = [
        f"bigint({_is_constant_sql(column)})" for column in SNAPSHOT_COLUMNS
    ]
    null_flags = [f"bigint(count({column}) < count(*))" for column in SNAPSHOT_COLUMNS]
    distinct_records = records.groupBy(*SNAPSHOT_COLUMNS).agg(
        *named_columns(copies="count(*)")
    )
    id_stats = (
        distinct_records.groupBy("customer_id")
        .agg(*named_columns(records="sum(copies)"))
        .select(
            *named_columns(
                duplicate_ids=total("records - 1"),
                missing_ids=total("records", "customer_id IS NULL"),
            )
        )
    )
    table_stats = distinct_records.select(
        *named_columns(
            total_rows=total("copies"),
            duplicate_rows=total("copies - 1"),
            columns_with_nulls=" + ".join(null_flags),
            constant_columns=" + ".join(constant_flags),
        )
    )
    return add_summary_columns(table_stats, id_stats).select(
        "total_rows",
        "duplicate_rows",
        *id_stats.columns,
        "columns_with_nulls",
        "constant_columns",
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return duplicated customer ids and flag those whose records conflict.

    Records are compared by the SHA-256 of all their fields, so digests are shuffled instead of full
    rows. Partial aggregation collapses exact duplicates before the shuffle, and the versions of an
    id stay distributed across tasks until they are counted.
    """
    # Adding zero normalizes -0.0 to 0.0, since the two compare as equal.
    fields = ", ".join(
        f"string({column} + 0D)" if data_type == "double" else f"string({column})"
        for column, data_type in records.select(*SNAPSHOT_COLUMNS).dtypes
    )
    digest = f"unhex(sha2(to_json(array({fields})), 256))"
    return (
        records.filter("customer_id IS NOT NULL")
        .selectExpr("customer_id", "file_name", f"{digest} AS digest")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                records="count(*)",
                versions="count(DISTINCT digest)",
                files="count(DISTINCT file_name)",
            )
        )
        .filter("records > 1")
        .withColumn("conflicting", expr("versions > 1"))
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by descending null count."""
    null_counts = summarize_each(
        df,
        (
            {
                "column_name": literal(column),
                "missing_count": f"count(*) - count(`{column}`)",
                "missing_percent": f"try_divide(100D * (count(*) - count(`{column}`)), count(*))",
            }
            for column in df.columns
        ),
    )
    rank_window = small_table_window(desc("missing_count"), "column_name")
    return null_counts.filter("missing_count > 0").withColumn(
        "missing_rank", row_number().over(rank_window)
    )


def count_domain_violations(records: DataFrame) -> DataFrame:
    """Count each non-null value other than 'Yes' and 'No' in the Yes/No columns."""
    return group_by_each(
        records.filter(any_true(rules.DOMAIN_RULES.values())),
        YES_NO_COLUMNS,
        "string",
        named_columns(failed_rows="count(*)"),
        name="column_name",
        value="bad_value",
    ).filter("bad_value NOT IN ('Yes', 'No')")


def count_consistency_violations(records: DataFrame) -> DataFrame:
    """Count the records that violate each cross-field consistency rule."""
    return summarize_each(
        records,
        (
            {"rule_id": literal(rule), "failed_rows": f"count_if({condition})"}
            for rule, condition in rules.CONSISTENCY_RULES.items()
        ),
    )


def count_range_violations(records: DataFrame) -> DataFrame:
    """Count negative amounts and invalid coordinates per column, with the observed min and max."""
    return summarize_each(
        records,
        (
            {
                "column_name": literal(column),
                "failed_rows": f"count_if({condition})",
                "min_value": f"double(min({column}))",
                "max_value": f"double(max({column}))",
            }
            for column, condition in rules.RANGE_RULES.items()
        ),
    )


def reconcile_revenue(records: DataFrame) -> DataFrame:
    """Count records whose total revenue does not match its components and report the largest gap."""
    return records.select(
        *named_columns(
            checked_rows="count(*)",
            incomplete_rows=f"count_if({rules.REVENUE_GAP} IS NULL)",
            failed_rows=f"count_if({rules.REVENUE_RULE})",
            max_gap=f"round(max({rules.REVENUE_GAP}), 6)",
        )
    )


def compute_column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute exact ``filled_rows``, ``null_rows`` and ``distinct_values`` (including null) per column.

    Columns are grouped by data type, so each is read once and compared without type conversion.
    """
    columns_by_type = defaultdict(list)
    for column, data_type in df.dtypes:
        columns_by_type[data_type].append(column)
    value_counts = union_tables(
        group_by_each(df, columns, data_type, named_columns(n="count(*)")).selectExpr(
            "feature", "value IS NULL AS is_null", "n"
        )
        for data_type, columns in columns_by_type.items()
    )
    return value_counts.groupBy("feature").agg(
        *named_columns(
            filled_rows=total("n", "NOT is_null"),
            null_rows=total("n", "is_null"),
            distinct_values="count(*)",
        )
    )


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct non-null count in one scan, using fixed-size HyperLogLog sketches."""

    def build_summary(column: str) -> dict[str, str]:
        hashed = f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_PRECISION}))"
        return {
            "column_name": literal(column),
            "filled_rows": f"count(`{column}`)",
            "approx_distinct": f"least({estimate}, count(`{column}`))",
            "is_constant": _is_constant_sql(column),
        }

    return summarize_each(df, map(build_summary, df.columns))


def _aggregate_by_id(
    customers: DataFrame, other: DataFrame, **aggregates: str
) -> DataFrame:
    """Compute ``is_customer``, ``other_rows`` and ``aggregates`` for each id in either table.

    A union and one aggregation replace an outer join, so null and skewed ids are partially
    aggregated before the shuffle.
    """
    customer_ids = customers.selectExpr("customer_id", "true AS listed")
    return (
        customer_ids.unionByName(
            other.withColumn("listed", lit(False)), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            *named_columns(
                is_customer="any(listed)",
                other_rows="count_if(NOT listed)",
                **aggregates,
            )
        )
    )


def audit_score_join(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Return a one-row summary of the coverage and cardinality of the customer-to-score join."""
    id_counts = _aggregate_by_id(
        customers,
        scores,
        usable="count_if(predicted_churn_probability BETWEEN 0 AND 1)",
    )
    return id_counts.select(
        *named_columns(
            customers="count_if(is_customer)",
            unscored_customers="count_if(is_customer AND other_rows = 0)",
            once_scored_customers="count_if(is_customer AND other_rows = 1)",
            repeat_scored_customers="count_if(is_customer AND other_rows > 1)",
            score_rows=total("other_rows"),
            null_id_rows=total("other_rows", "customer_id IS NULL"),
            orphan_rows=total(
                "other_rows", "customer_id IS NOT NULL AND NOT is_customer"
            ),
            invalid_probability_rows=total("other_rows - usable"),
            one_to_one="count_if(customer_id IS NOT NULL AND other_rows > 1) = 0",
        )
    )


def reconcile_split(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the ids that are unknown or lack exactly one valid train/test assignment."""
    id_counts = _aggregate_by_id(
        customers,
        assignments.filter("customer_id IS NOT NULL"),
        train_rows="count_if(split = 'train')",
        test_rows="count_if(split = 'test')",
    )
    problems = [
        ("other_rows = 0", "missing"),
        ("NOT is_customer", "unknown_customer"),
        ("train_rows > 0 AND test_rows > 0", "overlap"),
        ("train_rows + test_rows < other_rows", "bad_label"),
        ("other_rows > 1", "repeated"),
    ]
    return id_counts.select(
        "customer_id",
        *named_columns(problem=case_when(problems), member_rows="other_rows"),
    ).filter("problem IS NOT NULL")
