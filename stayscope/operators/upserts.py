"""Deduplication and upserts that keep the latest version per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct


def get_latest_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Spark applies the top-1 limit in every input task before the shuffle, so even a heavily skewed
    key shuffles only one row per task.
    """
    latest_first = Window.partitionBy(key).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def upsert_latest(
    target: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the newer row when a key is in both.

    Keys must be unique in each input. A target row with a null version is older than any update.
    Each side is joined only to the versions of the updated keys, so a modest batch never shuffles
    the target table.
    """
    row_version = struct(*version_cols)
    other_version = col("_version")
    keys_match = col(key) == col("_key")

    def select_versions(df: DataFrame) -> DataFrame:
        versioned = df.filter(col(version_cols[0]).isNotNull())
        return versioned.select(col(key).alias("_key"), row_version.alias("_version"))

    unchanged_rows = target.join(
        select_versions(updates),
        keys_match & (other_version > row_version),
        "left_anti",
    )
    matched_rows = target.join(updates.select(key), key, "left_semi")
    applied_updates = updates.join(
        select_versions(matched_rows),
        keys_match & (other_version >= row_version),
        "left_anti",
    )
    return unchanged_rows.unionByName(applied_updates)
