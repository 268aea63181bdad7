"""Reshaping helpers for computing many aggregations in one scan, with long-format output."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.functions.sql import Scalar, literal, sql_literals, record


def group_by_each(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    aggregates: Sequence[Column],
    *,
    name: str = "feature",
    value: str = "value",
    within: Sequence[str] = (),
) -> DataFrame:
    """Group by each of ``columns`` separately, in one scan and one shuffle.

    The result has one row per ``within`` group, column (in ``name``) and distinct value (in ``value``,
    cast to ``value_type``, including null). Columns are encoded by index and mapped back to their
    names after the aggregation, which keeps the hashed and shuffled keys short.
    """
    cast_values = ", ".join(f"CAST(`{column}` AS {value_type})" for column in columns)
    group_keys = [*within, "_column", "_value"]
    grouped = (
        df.selectExpr("*", f"posexplode(array({cast_values})) AS (_column, _value)")
        .groupBy(*group_keys)
        .agg(*aggregates)
    )
    return grouped.selectExpr(
        *within,
        f"array({sql_literals(columns)})[_column] AS {name}",
        f"_value AS {value}",
        *grouped.columns[len(group_keys) :],
    )


def summarize_each(df: DataFrame, summaries: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute one row per summary (a mapping of column name to SQL aggregate) in one scan.

    Every summary produces a row even when the input is empty.
    """
    aggregated = df.selectExpr(
        f"array({', '.join(map(record, summaries))}) AS summaries"
    )
    return aggregated.select(inline("summaries"))


def cross_join_settings(
    df: DataFrame, settings: Iterable[Mapping[str, Scalar]]
) -> DataFrame:
    """Cross join ``df`` with a short list of settings, adding a column for each setting key."""
    structs = (
        record({name: literal(value) for name, value in setting.items()})
        for setting in settings
    )
    return df.selectExpr("*", f"inline(array({', '.join(structs)}))")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def add_summary_columns(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Add the columns of one-row ``summaries`` to every row, using scalar subqueries."""
    subqueries = {
        f"_summary_{index}": summary.select(struct("*")).scalar()
        for index, summary in enumerate(summaries)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a lookup table or report, that can be read without running tasks."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )
