"""Distributed running totals and row numbers over groups of any size.

Spark processes each window partition in a single task, which does not scale to ranking all
customers. These functions range-partition the rows into blocks, run windows within each block, and
offset the results by the totals of the preceding blocks.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from stayscope.functions.sql import literal, named_columns, record
from stayscope.storage import materialize

BLOCK = "_block"

# The largest k for which Spark applies a top-k limit within each task before the shuffle.
SHORT_LIST = 1000

# Settings for ``add_running_totals_by_attribute``: the group key columns, the target rows per block
# after exploding attributes, and the maximum number of (block, group) totals to broadcast.
ATTRIBUTE_GROUP = ("attribute", "group_value")
BLOCK_ROWS = 100_000
MAX_CARRIES = 250_000

SortOrder = Sequence[str | Column]

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_EARLIER = (Window.unboundedPreceding, -1)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


def small_table_window(*order_by: str | Column) -> WindowSpec:
    """Return an unpartitioned window for a bounded table, e.g. one row per field, segment or bin.

    It runs in a single task. For tables that grow with the data, use ``add_running_totals``.
    """
    return Window.orderBy(*order_by)


def ordered_blocks(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition ID as ``BLOCK``.

    Spark samples the range boundaries, so the result is checkpointed: every later read must see
    the same blocks, even after an executor is lost.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def _build_window_sums(
    prefix: str, sum_columns: Sequence[str], window: WindowSpec
) -> list[Column]:
    return [
        F.sum(column).over(window).alias(f"{prefix}_{column}") for column in sum_columns
    ]


def _add_block_totals(
    blocks: DataFrame,
    order_by: SortOrder,
    sum_columns: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    block_window = Window.partitionBy(BLOCK, *group_by).orderBy(*order_by)
    return blocks.select(
        "*",
        *_build_window_sums("running", sum_columns, block_window.rowsBetween(*_SO_FAR)),
        *_build_window_sums("total", sum_columns, block_window.rowsBetween(*_WHOLE)),
    )


def _add_cross_block_totals(
    blocks: DataFrame,
    partial_totals: DataFrame,
    sum_columns: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Combine each block's ``partial_totals`` with the totals of the group's other blocks.

    Only groups that cross a block boundary need an offset, so the broadcast size depends on the
    number of blocks rather than the number of rows or groups.
    """
    join_key = struct(BLOCK, *group_by)
    group_window = Window.partitionBy(*group_by).orderBy(BLOCK)
    block_offsets = (
        blocks.groupBy(BLOCK, *group_by)
        .agg(*named_columns(**{column: f"sum({column})" for column in sum_columns}))
        .select(
            join_key.alias("_place"),
            *_build_window_sums(
                "_earlier", sum_columns, group_window.rowsBetween(*_EARLIER)
            ),
            *_build_window_sums(
                "_overall", sum_columns, group_window.rowsBetween(*_WHOLE)
            ),
            F.count("*").over(group_window.rowsBetween(*_WHOLE)).alias("_blocks"),
        )
        .filter("_blocks > 1")
    )
    select_exprs = {
        column: f"`{column}`" for column in partial_totals.columns if column != BLOCK
    }
    for column in sum_columns:
        select_exprs[f"running_{column}"] = (
            f"running_{column} + coalesce(_earlier_{column}, 0)"
        )
        select_exprs[f"total_{column}"] = f"coalesce(_overall_{column}, total_{column})"
    return partial_totals.join(
        broadcast(block_offsets), join_key == col("_place"), "left"
    ).selectExpr(*(f"{expr} AS `{name}`" for name, expr in select_exprs.items()))


def add_running_totals(
    rows: DataFrame,
    order_by: SortOrder,
    sum_columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group sum ``total_<column>``.

    ``order_by`` must be unique within each group: aggregate ties first, or add an ID as a
    tiebreaker. ``sum_columns`` must not contain nulls.
    """
    blocks = ordered_blocks(rows, [*group_by, *order_by])
    num_blocks = blocks.rdd.getNumPartitions()
    if num_blocks <= 1:
        return _add_block_totals(blocks, order_by, sum_columns, group_by).drop(BLOCK)
    partial_totals = _add_block_totals(
        blocks.repartitionById(num_blocks, BLOCK), order_by, sum_columns, group_by
    )
    return _add_cross_block_totals(blocks, partial_totals, sum_columns, group_by)


def _explode_attributes(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode to one row per non-null attribute. ``unpivot`` would lose the input partitioning."""
    structs = (
        record({"attribute": literal(a), "group_value": f"`{a}`"}) for a in attributes
    )
    exploded = rows.selectExpr("*", f"inline(array({', '.join(structs)}))").drop(
        *attributes
    )
    return exploded.filter("group_value IS NOT NULL")


def _assign_score_blocks(rows: DataFrame, score: str, count: int) -> DataFrame:
    """Add a ``BLOCK`` number for about ``count`` quantile buckets of ``score``, without a shuffle.

    Blocks follow Spark's descending order: NaN first, null last. Quantile accuracy affects only
    block balance. Zero is always a split, because ``Bucketizer`` needs at least two buckets.
    """
    probabilities = [k / count for k in range(1, count)]
    quantiles = (
        rows.approxQuantile(score, probabilities, 0.01 / count) if probabilities else []
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=score, outputCol=BLOCK, handleInvalid="keep"
    )
    descending_block_id = F.expr(f"{len(splits)} - coalesce(int({BLOCK}), -1)")
    return bucketizer.transform(rows).withColumn(BLOCK, descending_block_id)


def add_running_totals_by_attribute(
    rows: DataFrame, score: str, sum_columns: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Add running totals within each non-null ``group_value`` of each ``attribute``.

    All groups are ordered by descending ``score``, so attributes can be exploded after the shuffle.
    ``rows`` must contain only the score, attributes and ``sum_columns``. Ties within a group are
    summed. Falls back to ``add_running_totals`` when there are too many groups to share blocks.
    """

    def aggregate_by_attribute(df: DataFrame) -> DataFrame:
        exploded = _explode_attributes(df, attributes)
        sums = named_columns(**{column: f"sum({column})" for column in sum_columns})
        return exploded.groupBy(*exploded.drop(*sum_columns).columns).agg(*sums)

    rows = materialize(rows)
    order_by = [desc(score)]
    num_rows, *cardinalities = rows.select(
        F.count("*"), *map(approx_count_distinct, attributes)
    ).first()
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        num_rows * len(attributes) // BLOCK_ROWS + 1,
        shuffle_partitions * len(attributes),
    )
    if num_blocks * sum(cardinalities) > MAX_CARRIES:
        return add_running_totals(
            aggregate_by_attribute(rows), order_by, sum_columns, ATTRIBUTE_GROUP
        )
    blocks = _assign_score_blocks(rows, score, num_blocks)
    aggregated = aggregate_by_attribute(blocks.repartitionById(num_blocks, BLOCK))
    partial_totals = _add_block_totals(
        aggregated, order_by, sum_columns, ATTRIBUTE_GROUP
    )
    return _add_cross_block_totals(
        _explode_attributes(blocks, attributes),
        partial_totals,
        sum_columns,
        ATTRIBUTE_GROUP,
    )


def _add_global_row_numbers(
    rows: DataFrame, order_by: SortOrder, name: str
) -> DataFrame:
    """Number rows with one sort, offsetting in-block positions by preceding blocks' row counts."""
    blocks = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {BLOCK: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum(F.count("*")).over(small_table_window(BLOCK))
    block_offsets = blocks.groupBy(BLOCK).agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    numbered = blocks.join(broadcast(block_offsets), BLOCK).withColumn(
        name, F.expr("_serial + _shift")
    )
    return numbered.drop(BLOCK, "_serial", "_shift")


def add_row_numbers(
    rows: DataFrame, order_by: SortOrder, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 in a new bigint column ``name``."""
    if not group_by:
        return _add_global_row_numbers(rows, order_by, name)
    numbered = add_running_totals(
        rows.withColumn("_row", lit(1)), order_by, ["_row"], group_by
    )
    return numbered.withColumnRenamed("running__row", name).drop("_row", "total__row")


def take_top_rows(rows: DataFrame, order_by: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``.

    Spark's top-k finishes in a single task, so it is used only for small limits.
    """
    if count <= SHORT_LIST:
        return rows.orderBy(*order_by).limit(count)
    return (
        add_row_numbers(rows, order_by, "_number")
        .filter(col("_number") <= count)
        .drop("_number")
    )


def add_shuffled_positions(
    rows: DataFrame, key: str, seed: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's pseudorandom, zero-based ``position`` in its group, and the ``group_size``.

    Rows are ordered by a seeded hash of the group and the unique ``key``, so the result does not
    depend on input order or partitioning. Hashes are uniform, which gives balanced blocks without
    sampling. Intended for a small number of groups.
    """
    num_blocks = min(
        16 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << 16
    )
    hashed = rows.withColumn("_draw", xxhash64(lit(seed), *group_by, key)).selectExpr(
        "*",
        "1 AS _row",
        f"shiftright(shiftright(_draw, 32) * {num_blocks}, 32) AS {BLOCK}",
    )
    partial_totals = _add_block_totals(hashed, ["_draw", key], ["_row"], group_by)
    return _add_cross_block_totals(
        hashed, partial_totals, ["_row"], group_by
    ).selectExpr(
        *rows.columns, "running__row - 1 AS position", "total__row AS group_size"
    )
