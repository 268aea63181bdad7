"""Incrementally maintain a table of what-if sessions from the scoring request stream."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from stayscope.operators.sessions import (
    SESSION_GAP,
    SUMMARY_SCHEMA,
    describe_sessions,
    merge_sessions,
    to_single_request_sessions,
    find_affected_sessions,
)
from stayscope.schema import REQUEST_ORDER
from stayscope.sources.keyed_table import KeyedTable
from stayscope.storage import materialize
from stayscope.streaming.feeds import ScoringJob, deduplicate_feed

STORED_SESSION_SCHEMA = (
    f"{SUMMARY_SCHEMA}, session_id bigint, batch_id bigint, live boolean"
)


@dataclass(frozen=True)
class SessionTracking(ScoringJob):
    """Groups each customer's requests into sessions separated by more than ``gap`` of inactivity.

    Requests can arrive arbitrarily late and extend or merge adjacent stored sessions. That rules
    out Spark's session windows, which need a watermark and would drop them. State is kept in the
    table instead: each batch rewrites only the affected sessions, in one atomic upsert.
    """

    gap: timedelta = SESSION_GAP

    def _table(self) -> KeyedTable:
        folder = f"{self.folder}/sessions"
        version_columns = ["batch_id", "live"]
        return KeyedTable(
            self.spark, folder, STORED_SESSION_SCHEMA, "session_id", version_columns
        )

    def apply_batch(self, scored_df: DataFrame, batch_id: int) -> None:
        """Merge deduplicated requests into the stored sessions, skipping already applied batches."""
        new_df = materialize(to_single_request_sessions(scored_df))
        affected_df = materialize(
            find_affected_sessions(
                self._table().read().filter("live"), new_df, self.gap
            )
        )
        if not affected_df.filter(col("batch_id") >= batch_id).isEmpty():
            return
        replaced_df = affected_df.select(new_df.columns)
        merged_df = merge_sessions(new_df.unionByName(replaced_df), self.gap)
        # Sessions are keyed by their first request. If that is unchanged, the live row takes
        # precedence over the tombstone in the upsert.
        changes = merged_df.withColumn("live", lit(True)).unionByName(
            replaced_df.withColumn("live", lit(False))
        )
        self._table().upsert(
            changes.selectExpr(
                "*", "opening.request_id AS session_id", f"{batch_id}L AS batch_id"
            )
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        scored_df = self.model.score(feed.filter("customer_id IS NOT NULL"))
        projected_df = scored_df.select("customer_id", *REQUEST_ORDER, "probability")
        return deduplicate_feed(projected_df, "request_id").writeStream.foreachBatch(
            self.apply_batch
        )

    def sessions(self) -> DataFrame:
        return describe_sessions(self._table().read().filter("live"))
