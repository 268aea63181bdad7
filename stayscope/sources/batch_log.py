"""An append-only Parquet table with exactly-once writes of streaming micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope.storage import Location, is_published, staged


@dataclass(frozen=True)
class BatchLog:
    """A table with one immutable, atomically committed partition per micro-batch."""

    spark: SparkSession
    folder: str
    schema: str

    def _partition(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def has(self, batch_id: int) -> bool:
        return is_published(self.spark, self._partition(batch_id))

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping it if already committed so replays are idempotent."""
        if not self.has(batch_id):
            with staged(self.spark, self._partition(batch_id)) as staging_dir:
                batch_df.write.parquet(staging_dir)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches or a single batch; return an empty DataFrame if nothing was written."""
        path = self.folder if batch_id is None else self._partition(batch_id)
        existing_paths = [path] if Location(self.spark, path).exists() else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*existing_paths)
            .drop("batch_id")
        )

    def follow(self) -> DataFrame:
        """Read the table as a stream that never receives batches out of order."""
        return self.spark.readStream.schema(self.schema).parquet(self._partition("*"))
