"""Publish result tables to a job's output folder.

Each table is written to a subfolder of the same name, which becomes visible only once complete.
A rerun replaces those tables and leaves the rest of the output folder unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope.session import map_concurrently
from stayscope.storage import staged

# RFC 4180 quoting, with whitespace preserved: ' Yes' and 'Yes' are different values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
}


def _write(df: DataFrame, path: str, file_format: str) -> None:
    with staged(df.sparkSession, path) as staging_path:
        df.write.save(staging_path, file_format, **_WRITE_OPTIONS[file_format])


def publish(
    folder: str,
    *,
    parquet: Mapping[str, DataFrame] | None = None,
    csv: Mapping[str, DataFrame] | None = None,
    json: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write named tables concurrently: Parquet for customers, CSV for summaries, JSON for reports."""
    writes = [
        (df, f"{folder}/{name}", file_format)
        for file_format, tables in {
            "parquet": parquet,
            "csv": csv,
            "json": json,
        }.items()
        for name, df in (tables or {}).items()
    ]
    if writes:
        map_concurrently(writes[0][0].sparkSession, lambda args: _write(*args), writes)


def publish_and_read_first(folder: str, **tables: DataFrame) -> DataFrame:
    """Publish named Parquet tables and read the first one back for downstream steps."""
    publish(folder, parquet=tables)
    name, df = next(iter(tables.items()))
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a published CSV table with an explicit schema, so codes like '00357' remain strings."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
