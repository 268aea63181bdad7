"""Incrementally refresh the stored customer table by upserting batches of changed records."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.checks import require_columns
from stayscope.functions.sql import case_when
from stayscope.operators.upserts import get_latest_per_key
from stayscope.schema import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
)
from stayscope.session import run_concurrently
from stayscope.sources.keyed_table import KeyedTable
from stayscope.storage import materialize


class CustomerStore:
    """A customer table under ``store_dir``, holding the snapshot with all merged updates applied.

    Updates replace whole records and are not validated here. Merges are idempotent and handle late
    or out-of-order updates. An interrupted merge leaves the previous table readable.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._customers = KeyedTable(
            spark,
            f"{store_dir}/customers",
            f"{SNAPSHOT_SCHEMA}, changed_at timestamp_ntz, update_id bigint, in_snapshot boolean",
            key="customer_id",
            version=UPDATE_ORDER,
        )
        self._quarantine = KeyedTable(
            spark,
            f"{store_dir}/quarantine",
            UPDATE_SCHEMA,
            key="update_id",
            version=["received_at"],
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from the snapshot if it does not exist yet."""
        if not self._customers.exists():
            self._customers.replace(
                snapshot.selectExpr(
                    *SNAPSHOT_COLUMNS,
                    "CAST(NULL AS timestamp_ntz) AS changed_at",
                    "bigint(NULL) AS update_id",
                    "true AS in_snapshot",
                )
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates and quarantine those with a null ``customer_id``."""
        require_columns(
            updates, [*UPDATE_ORDER, "received_at", *SNAPSHOT_COLUMNS], "a merge"
        )
        keyed_updates = updates.filter("customer_id IS NOT NULL")
        latest_updates = materialize(
            get_latest_per_key(keyed_updates, "customer_id", UPDATE_ORDER)
        )
        # Semi-join on the batch keys first to avoid shuffling the stored table for small batches.
        existing = self._customers.read().join(
            latest_updates, "customer_id", "left_semi"
        )
        changes = latest_updates.join(
            existing.select("customer_id", "in_snapshot"), "customer_id", "left"
        )
        changes = changes.selectExpr(
            *SNAPSHOT_COLUMNS, *UPDATE_ORDER, "in_snapshot IS TRUE AS in_snapshot"
        )
        run_concurrently(
            updates.sparkSession,
            lambda: self._customers.upsert(changes),
            lambda: self._quarantine.upsert(updates.filter("customer_id IS NULL")),
        )

    def customers(self) -> DataFrame:
        """Return each customer's current record with its ``merge_action`` and ``update_id``."""
        actions = [("update_id IS NULL", "kept"), ("in_snapshot", "updated")]
        return self._customers.read().selectExpr(
            *SNAPSHOT_COLUMNS,
            f"{case_when(actions, 'inserted')} AS merge_action",
            "update_id",
        )

    def quarantined(self) -> DataFrame:
        """Return the updates with a null ``customer_id``, deduplicated by ``update_id``."""
        return self._quarantine.read()


def merge_updates(
    snapshot: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Merge ``updates`` into the store in ``output_dir``, seeding it from ``snapshot`` if new."""
    store = CustomerStore(snapshot.sparkSession, output_dir)
    store.start_from(snapshot)
    store.merge(updates)
    return store.customers()
