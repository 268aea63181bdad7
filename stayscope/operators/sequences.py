"""Skew-tolerant window functions over each key's ordered rows.

A standard window processes all rows of a key in one task. This module uses a small sample to detect
hot keys and range-partition their rows into blocks. The rows are shuffled once, by key and block,
and the windows run within each block. Carry-over values from other blocks, such as a running total
or the preceding row's value, come from a table with one row per block of a hot key.

Sampling only affects load balancing; the result matches a standard window for any block boundaries.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Sample size limits, which also bound the number of blocks and broadcast rows.
SAMPLE_PER_PARTITION = 8
MAX_SAMPLE = 16_384

_BLOCK_COLUMN = "_sequence_block"
_MERGE_FUNCTIONS = {
    "sum": lambda current, previous: coalesce(current + previous, current, previous),
    "min": least,
    "max": greatest,
    "last": coalesce,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running 'sum', 'min', 'max' or 'last' over the non-null values of a SQL expression."""

    function: str
    value: str
    with_own_row: bool = True

    def __post_init__(self) -> None:
        if self.function not in _MERGE_FUNCTIONS:
            raise ValueError(
                f"{self.function} is not one of {', '.join(_MERGE_FUNCTIONS)}"
            )

    def _so_far(self, value: Column, window: WindowSpec, with_own_row: bool) -> Column:
        aggregate = last(value, True) if self.function == "last" else self.fold(value)
        return aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, 0 if with_own_row else -1)
        )

    def fold(self, values: Column) -> Column:
        """Aggregate ``values`` without a window. Only valid for order-independent functions."""
        return call_function(self.function, values)

    def inside(self, rows: WindowSpec) -> Column:
        return self._so_far(expr(self.value), rows, self.with_own_row)

    def summary(self, sort_key: Column) -> Column:
        value = expr(self.value)
        if self.function == "last":
            return max_by(value, when(value.isNotNull(), sort_key))
        return self.fold(value)

    def handed_over(self, summary: Column, window: WindowSpec) -> Column:
        return self._so_far(summary, window, with_own_row=False)

    def complete(self, local_value: Column, carry_value: Column) -> Column:
        return _MERGE_FUNCTIONS[self.function](local_value, carry_value)


@dataclass(frozen=True)
class AdjacentValue:
    """The lag of a SQL expression, or its lead if ``following`` is set; null if there is no such row."""

    value: str
    following: bool = False

    def _boxed(self) -> Column:
        # Wrap in a struct to distinguish a null value from a missing adjacent row.
        return struct(expr(self.value).alias("value"))

    def inside(self, rows: WindowSpec) -> Column:
        return self.handed_over(self._boxed(), rows)

    def summary(self, sort_key: Column) -> Column:
        return (min_by if self.following else max_by)(self._boxed(), sort_key)

    def handed_over(self, summary: Column, window: WindowSpec) -> Column:
        return (lead if self.following else lag)(summary).over(window)

    def complete(self, local_value: Column, carry_value: Column) -> Column:
        return coalesce(local_value, carry_value)["value"]


def compute_block_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return a block number that is non-decreasing in sort order for hot keys and null for other keys."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    sort_key = struct(key_hash.alias("_key"), *order_by)
    sample = (
        rows.select(sort_key.alias("place"))
        .orderBy(xxhash64("place"))
        .limit(min(SAMPLE_PER_PARTITION * num_partitions, MAX_SAMPLE))
    )
    sampled_rows = json.loads(
        sample.agg(to_json(sort_array(collect_list("place")))).first()[0]
    )
    hot_keys = {
        key
        for key, count in Counter(row["_key"] for row in sampled_rows).items()
        if count > 1
    }
    boundary_rows = [row for row in sampled_rows if row["_key"] in hot_keys]
    boundaries = from_json(
        lit(json.dumps(boundary_rows)), ArrayType(sample.schema["place"].dataType)
    )

    def advance_binary_search(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    search_steps = lit(
        [1 << bit for bit in range(len(boundary_rows).bit_length(), -1, -1)]
    )
    return when(
        key_hash.isin(sorted(hot_keys)),
        F.aggregate(search_steps, lit(0), advance_binary_search),
    )


def over_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **scans: RunningAggregate | AdjacentValue,
) -> DataFrame:
    """Add a column for each window function in ``scans``, per key in ascending order with nulls first.

    ``order_by`` must name fixed-width columns that uniquely order a key's rows, such as a timestamp
    and an id. Null is treated as a regular key. Besides the main shuffle, ``rows`` is scanned for
    the sample and for the hot keys, so it must be deterministic.
    """
    blocks = rows.withColumn(_BLOCK_COLUMN, compute_block_numbers(rows, keys, order_by))
    block_key = struct(*keys, _BLOCK_COLUMN)
    sort_key = struct(*order_by)
    local_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    local_columns = {}
    summaries = []
    carry_columns = {}
    output_columns = {}
    for name, scan in scans.items():
        local_name = f"_inside_{name}"
        carry_name = f"_carried_{name}"
        local_columns[local_name] = scan.inside(local_window)
        summaries.append(scan.summary(sort_key).alias(carry_name))
        carry_columns[carry_name] = scan.handed_over(
            col(carry_name), cross_block_window
        )
        output_columns[name] = scan.complete(col(local_name), col(carry_name))

    carry_values = (
        blocks.filter(col(_BLOCK_COLUMN).isNotNull())
        .groupBy(*keys, _BLOCK_COLUMN)
        .agg(*summaries)
        .withColumns(carry_columns)
        .select(block_key.alias("_receiver"), *carry_columns)
    )
    return (
        blocks.withColumns(local_columns)
        .join(broadcast(carry_values), block_key == col("_receiver"), "left")
        .withColumns(output_columns)
        .drop(_BLOCK_COLUMN, "_receiver", *local_columns, *carry_columns)
    )
