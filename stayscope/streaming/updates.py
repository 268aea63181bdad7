"""Streaming jobs that process the customer update feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stayscope.functions.sql import literal, named_columns
from stayscope.operators.rules import RULE_FAMILIES, failure_reasons
from stayscope.schema import UPDATE_ORDER, UPDATE_SCHEMA
from stayscope.sources.keyed_table import KeyedTable
from stayscope.sources.outputs import publish
from stayscope.storage import Location
from stayscope.streaming.feeds import ScoringJob, StreamJob, deduplicate_feed

CURRENT_SCORE_SCHEMA = (
    "customer_id string, changed_at timestamp_ntz, update_id bigint, "
    "predicted_probability double, campaign_eligible boolean"
)


class Rescoring(ScoringJob):
    """Keeps each customer's score in sync with their latest record.

    Both tables keep the latest row per key, so late and replayed batches need no streaming state.
    """

    def _scores(self) -> KeyedTable:
        folder = f"{self.folder}/scores"
        return KeyedTable(
            self.spark, folder, CURRENT_SCORE_SCHEMA, "customer_id", UPDATE_ORDER
        )

    def _quarantine(self) -> KeyedTable:
        folder = f"{self.folder}/quarantine"
        return KeyedTable(
            self.spark, folder, UPDATE_SCHEMA, "update_id", ["received_at"]
        )

    def apply_batch(self, updates: DataFrame) -> None:
        """Upsert the scores for a batch and quarantine updates with a null ``customer_id``."""
        is_eligible = (
            f"churn_label <=> 'No' AND probability >= {literal(self.threshold)}"
        )
        scores = self.model.score(updates.filter("customer_id IS NOT NULL")).select(
            "customer_id",
            *UPDATE_ORDER,
            *named_columns(
                predicted_probability="probability", campaign_eligible=is_eligible
            ),
        )
        self._scores().upsert(scores)
        self._quarantine().upsert(updates.filter("customer_id IS NULL"))

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(
            lambda batch_df, _: self.apply_batch(batch_df)
        )

    def scores(self) -> DataFrame:
        return self._scores().read()

    def quarantined(self) -> DataFrame:
        return self._quarantine().read()


class UpdateValidation(StreamJob):
    """Routes each update exactly once to ``accepted``, or to ``quarantine`` with failure reasons.

    Each micro-batch writes one partition per table. A batch replayed after a restart overwrites
    those partitions, so no rows are duplicated.
    """

    def route_batch(self, validated_df: DataFrame, batch_id: int) -> None:
        """Split a batch on its failure ``reasons`` and write the accepted and quarantined rows."""
        tables = {
            "accepted": validated_df.filter("size(reasons) = 0").drop("reasons"),
            "quarantine": validated_df.filter("size(reasons) > 0"),
        }
        validated_df.persist()
        try:
            for name, df in tables.items():
                publish(f"{self.folder}/{name}", parquet={f"batch_id={batch_id}": df})
        finally:
            validated_df.unpersist()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        validated_df = deduplicate_feed(feed, "update_id").withColumn(
            "reasons", failure_reasons()
        )
        return validated_df.writeStream.foreachBatch(self.route_batch)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        existing_paths = [path] if Location(self.spark, path).exists() else []
        return self.spark.read.schema(schema).parquet(*existing_paths).drop("batch_id")

    def accepted(self) -> DataFrame:
        return self._read("accepted", UPDATE_SCHEMA)

    def quarantined(self) -> DataFrame:
        return self._read("quarantine", f"{UPDATE_SCHEMA}, reasons array<string>")

    def verdicts(self) -> DataFrame:
        """Return each processed update with a failure flag per rule family and an ``accepted`` flag."""
        all_updates = self.quarantined().unionByName(
            self.accepted(), allowMissingColumns=True
        )
        failure_flags = {
            family: f"exists(reasons, reason -> startswith(reason, '{family}:')) IS TRUE"
            for family in RULE_FAMILIES
        }
        return all_updates.select(
            "update_id", *named_columns(**failure_flags, accepted="reasons IS NULL")
        )
