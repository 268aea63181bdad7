"""DataFrame helpers for avoiding join skew and name collisions with a caller's columns."""

import pickle
import uuid
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

BROADCAST_BYTES = 32 << 20
SALTS = 1024
LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class SelfContainedModel:
    """Broadcast wrapper that unpickles to the model, even on executors without this package.

    Spark serializes a task's functions by value, but a broadcast's classes only by reference.
    """

    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def id_sort_key(id_column: Column) -> Column:
    """Return a non-null sort key for an integer id, with null ids sorting last."""
    return coalesce(id_column.cast("long"), lit(LAST_ID))


def document_key(id_column: Column, text: Column) -> Column:
    """Return a key that identifies and orders documents, even with null or duplicate ids."""
    version = xxhash64(text.cast("string"))
    return struct(id_sort_key(id_column).alias("id"), version.alias("version"))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct is produced by ``explode``, so filter pushdown cannot make Spark evaluate it twice.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, explode(array(fields)))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def salted_left_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a ``table`` with one row per join key, using salting to handle skew.

    The salt is a hash of the ``spread_by`` column, and each table row is replicated only for the
    salts that occur with its key. ``df`` is read twice, so it should be materialized or cheap.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def materialize_for_join(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize ``table`` and add a broadcast or sort-merge hint based on its measured size.

    Only a small table is broadcast, which avoids shuffling the texts it is joined to.
    """
    table = materialize(table)
    size_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table.hint("merge")


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, listed: bool
) -> DataFrame:
    """Semi-join ``df`` on ``key`` to the single-column ``keys`` if ``listed``, else anti-join."""
    keys = materialize_for_join(keys.toDF("key"), lit(64))
    return df.join(keys, key == keys["key"], "left_semi" if listed else "left_anti")
