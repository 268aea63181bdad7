"""The standard input tables, each stored as ``<data_dir>/<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stayscope.session import tune_session
from stayscope.storage import Location

# Below MIN_REPARTITION_BYTES, one task is as fast as many. Above SPLITTABLE_FILE_BYTES per core,
# the scan has enough parallelism without repartitioning.
MIN_REPARTITION_BYTES = 1 << 20
SPLITTABLE_FILE_BYTES = 32 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def feed_path(data_dir: str, name: str) -> str:
    """Return the table path as a glob, so a stream can read either a single file or a folder."""
    return table_path(data_dir, f"{{{name}}}")


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise an error listing every missing input, so they can all be fixed before the next run."""
    missing = [path for path in paths if not Location(spark, path).exists()]
    if missing:
        raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune_session(spark).read.parquet(table_path(data_dir, name))


def repartition_small_table(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a table with a few small files across all cores before expensive per-row work.

    A Parquet row group cannot be split, so such a table would otherwise be processed by one task.
    Large tables already scan in parallel and are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= num_cores:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    if MIN_REPARTITION_BYTES <= total_bytes < num_cores * SPLITTABLE_FILE_BYTES:
        return df.repartition(num_cores, *partition_columns)
    return df
