"""A lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from stayscope.functions.sql import total

BROADCAST_BYTES = 64 << 20
HOT_KEYS = 10_000
BYTES_PER_FIELD = 16


def _measure(table: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a table of numbers, strings and numeric arrays."""
    size_exprs = [f"{BYTES_PER_FIELD * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8 * array_size({field.name}), 0)")
    return table.selectExpr(total(" + ".join(size_exprs))).first()[0]


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    size: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to a stored or checkpointed lookup ``table`` that has one row per key.

    The table is broadcast if its estimated size allows; pass ``size`` in bytes if it is known.
    Otherwise only the hot keys are broadcast, ranked by the ``weight`` column, which must hold each
    key's matching row count. Rows with hot or null keys are salted to spread them across shuffle
    partitions, and no remaining key accounts for more than ``1 / HOT_KEYS`` of the rows.
    """
    keys = list(keys)
    if (_measure(table) if size is None else size) <= BROADCAST_BYTES:
        return df.join(broadcast(table), keys, "left")

    lookup = table.select(*keys, struct(*table.drop(*keys).columns).alias("_cold"))
    hot_lookup = lookup.orderBy(desc(f"_cold.{weight}"), *keys).limit(HOT_KEYS)
    is_hot_or_null = " OR ".join(
        ["_hot IS NOT NULL", *(f"{key} IS NULL" for key in keys)]
    )
    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    salt = when(expr(is_hot_or_null), xxhash64(*df.columns).bitwiseOR(1)).otherwise(0)
    # Catalyst would constant-fold a literal 0, removing the salt from the join key and the shuffle.
    zero_salt_lookup = lookup.withColumn("_salt", expr("explode(array(0L))"))
    return (
        df.join(broadcast(hot_lookup.withColumnRenamed("_cold", "_hot")), keys, "left")
        .withColumn("_salt", salt)
        .join(zero_salt_lookup, [*keys, "_salt"], "left")
        .withColumn("_found", coalesce("_hot", "_cold"))
        .select(*keys, *df.drop(*keys).columns, "_found.*")
    )
