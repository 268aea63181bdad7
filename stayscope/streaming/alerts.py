"""Generate alerts on risk changes from the customer update stream."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stayscope.functions.sql import named_columns
from stayscope.functions.times import timestamp_literal
from stayscope.operators.alerts import (
    OVERDUE_AFTER,
    generate_alerts,
    compute_risk_states,
)
from stayscope.schema import UPDATE_ORDER
from stayscope.sources.batch_log import BatchLog
from stayscope.sources.keyed_table import KeyedTable
from stayscope.storage import materialize
from stayscope.streaming.feeds import ScoringJob

STATE_SCHEMA = (
    "customer_id string, changed_at timestamp_ntz, update_id bigint, received_at timestamp_ntz, "
    "probability double, risky boolean"
)
ALERT_SCHEMA = (
    "update_id bigint, alert string, customer_id string, alert_at timestamp_ntz, "
    "predicted_probability double"
)


@dataclass(frozen=True)
class RiskAlerting(ScoringJob):
    """Appends to ``alerts`` when a customer enters or leaves high risk, or stays there too long.

    Files must arrive in ``received_at`` order, because its latest value drives timeouts.
    Customer state is kept in a table rather than Spark's state store to avoid skew: a stateful
    function processes all rows for a key in one task, and one account may dominate the feed.

    Each batch appends its alerts and then updates the state. Both steps are idempotent, so a
    restart at any point neither loses nor duplicates an alert.
    """

    overdue_after: timedelta = OVERDUE_AFTER

    def _states(self) -> KeyedTable:
        folder = f"{self.folder}/states"
        return KeyedTable(self.spark, folder, STATE_SCHEMA, "customer_id", UPDATE_ORDER)

    def _alerts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/alerts", ALERT_SCHEMA)

    def _advance_clock(
        self, batch_df: DataFrame, batch_id: int
    ) -> list[datetime | None]:
        """Record the feed's latest ``received_at`` and return its value before and after the batch."""
        clock_log = BatchLog(
            self.spark, f"{self.folder}/clock", "received_at timestamp_ntz"
        )
        latest = named_columns(received_at="max(received_at)")
        arrival_times = clock_log.read(batch_id - 1).unionByName(
            batch_df.select("received_at")
        )
        clock_log.append(arrival_times.select(*latest), batch_id)
        return [
            clock_log.read(batch).select(*latest).first()[0]
            for batch in (batch_id - 1, batch_id)
        ]

    def start_from(self, snapshot: DataFrame) -> None:
        """Note who is risky in the snapshot, without alerting, unless the job has begun already."""
        if not self._states().exists():
            null_ts = timestamp_literal(None)
            initial_df = snapshot.select(
                "*",
                *named_columns(
                    changed_at=null_ts, update_id="bigint(NULL)", received_at=null_ts
                ),
            )
            self._states().replace(
                compute_risk_states(initial_df, self.model, self.threshold).filter(
                    "risky"
                )
            )

    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        new_states = materialize(
            compute_risk_states(updates, self.model, self.threshold).distinct()
        )
        if not self._alerts().has(batch_id):
            since, until = self._advance_clock(new_states, batch_id)
            new_alerts = generate_alerts(
                self._states().read(), new_states, since, until, self.overdue_after
            )
            self._alerts().append(new_alerts, batch_id)
        self._states().upsert(new_states.filter("customer_id IS NOT NULL"))

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(self.apply_batch)

    def alerts(self) -> DataFrame:
        return self._alerts().read()
