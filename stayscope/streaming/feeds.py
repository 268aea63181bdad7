"""Shared streaming utilities: file sources, deduplication and job base classes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayscope.functions.times import to_zoned_timestamp, microseconds
from stayscope.modeling.candidates import ChurnModel
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.schema import REQUEST_SCHEMA, UPDATE_SCHEMA
from stayscope.session import tune_session

# Store state in RocksDB on executor disks and checkpoint only each batch's changes.
# Row count tracking is disabled because it adds a read to every write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Limits micro-batch size, so a large backlog is processed over multiple batches.
BATCH_BYTES_PER_CORE = 128 << 20
# Pass as ``files_per_batch`` for a stored feed whose files are not in arrival order.
MAX_FILES_PER_TRIGGER = (1 << 31) - 1


def _read(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = tune_session(spark).readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)


def read_requests(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream scoring requests from Parquet files in a folder or matching a glob."""
    return _read(spark, path, REQUEST_SCHEMA, files_per_batch)


def read_updates(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream customer updates from Parquet files in a folder or matching a glob."""
    return _read(spark, path, UPDATE_SCHEMA, files_per_batch)


def deduplicate_within_arrow_batches(feed: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID in each Arrow batch. Only the IDs are sent to Python."""

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), np.bool_)
        mask[np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]] = True
        return pa.array(mask)

    return feed.filter(is_first_in_batch.asNondeterministic()(id_column))


def deduplicate_feed(feed: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a feed on ``id_column``, dropping redelivered records.

    Records can arrive arbitrarily late, so no watermark is used: it would drop late records and
    miss late duplicates. The state holds only the IDs, evenly distributed by hash partitioning.

    Streaming ``dropDuplicates`` shuffles every row, so each task first deduplicates within its own
    Arrow batches. This prevents a frequently resent record from skewing one partition.
    """
    return deduplicate_within_arrow_batches(feed, id_column).dropDuplicates([id_column])


def with_arrival_watermark(
    feed: DataFrame, event_time_column: str, delay: timedelta
) -> DataFrame:
    """Add an event-time column derived from ``received_at`` and watermark it with ``delay``."""
    timestamped_df = feed.withColumn(
        event_time_column, expr(to_zoned_timestamp("received_at"))
    )
    return timestamped_df.withWatermark(
        event_time_column, f"{microseconds(delay)} microseconds"
    )


def deduplicate_ordered_feed(
    feed: DataFrame, id_column: str, max_lateness: timedelta
) -> DataFrame:
    """Like ``deduplicate_feed`` but with bounded state, for files arriving in ``received_at`` order.

    A duplicate keeps its original arrival time, so it is either still in state or behind the
    watermark. An extra millisecond of delay admits further records with the latest timestamp.
    """
    delay = max_lateness + timedelta(milliseconds=1)
    watermarked_df = with_arrival_watermark(
        deduplicate_within_arrow_batches(feed, id_column), "_arrived", delay
    )
    return watermarked_df.dropDuplicates([id_column, "_arrived"]).drop("_arrived")


def await_any_and_stop_all(*queries: StreamingQuery) -> None:
    """Wait until any query terminates or fails, then stop all of them."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_STORE_SETTINGS``, so a query copies them on startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``.

    A job restarted with the same folder resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the feed."""

    def _start(
        self, writer: DataStreamWriter, checkpoint_name: str, interval: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/{checkpoint_name}"
            )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        """
        return self._start(self._writer(feed), "progress", interval)

    def follow(self, feed: DataFrame, interval: str | None = None) -> None:
        """Run the job and block until it terminates."""
        self.start(feed, interval).awaitTermination()

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available data, then return."""
        self.follow(feed)


@dataclass(frozen=True)
class ScoringJob(StreamJob):
    """A streaming job that scores records with a fixed model and threshold."""

    model: ChurnModel
    threshold: float = HIGH_RISK_THRESHOLD
