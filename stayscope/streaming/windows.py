"""Aggregate predicted risk over sliding windows, with final results and bounded state.

Two streaming queries are chained. The first scores and deduplicates requests and routes late ones
to a separate log; the second aggregates the rest. Lateness depends only on a request's own two
timestamps, and windows close by arrival time, so results do not depend on micro-batch boundaries.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayscope.functions.sql import literal, named_columns
from stayscope.functions.times import to_zoned_timestamp, interval, utc_date
from stayscope.schema import PREDICTORS, REQUEST_SCHEMA
from stayscope.sources.batch_log import BatchLog
from stayscope.storage import materialize
from stayscope.streaming.feeds import (
    ScoringJob,
    await_any_and_stop_all,
    deduplicate_ordered_feed,
    with_arrival_watermark,
)

WINDOW_DAYS = 7
ALLOWED_DELAY = timedelta(hours=24)

ARRIVAL_SCHEMA = "request_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, probability double"
WINDOW_SCHEMA = (
    "window_start date, window_end date, requests bigint, mean_probability double, "
    "high_risk_requests bigint"
)

_ARRIVAL_COLUMNS = ["request_id", "submitted_at", "received_at", "probability"]


@dataclass(frozen=True)
class SlidingRiskMonitor(ScoringJob):
    """Aggregate risk by submission time in ``window_days`` windows starting at each UTC midnight.

    A request received more than ``allowed_delay`` after submission goes to ``late_requests`` and
    is excluded from the risk metrics. Once the feed's ``received_at`` is that far past a window's
    end, the window is appended to ``closed_windows`` and evicted from state.

    Files must arrive in ``received_at`` order, within a tolerance of ``max_disorder``. Older rows
    are dropped as redeliveries, which allows request ids to be evicted from state too;
    ``unaccounted`` reports any requests that were dropped incorrectly.
    """

    window_days: int = WINDOW_DAYS
    allowed_delay: timedelta = ALLOWED_DELAY
    max_disorder: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.window_days < 1 or min(
            self.allowed_delay, self.max_disorder
        ) < timedelta(0):
            raise ValueError(
                "a window lasts at least one day, and delays cannot be negative"
            )

    def _arrivals(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/arrivals", ARRIVAL_SCHEMA)

    def _late(self) -> BatchLog:
        schema = f"{REQUEST_SCHEMA}, probability double"
        return BatchLog(self.spark, f"{self.folder}/late_requests", schema)

    def _closed(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/closed_windows", WINDOW_SCHEMA)

    def _on_time(self, received_expr: str = to_zoned_timestamp("received_at")) -> str:
        return f"{received_expr} <= {to_zoned_timestamp(f'submitted_at + {interval(self.allowed_delay)}')}"

    def _windows(
        self, df: DataFrame, metadata: dict | None = None, **agg_exprs: str
    ) -> DataFrame:
        submitted = expr(to_zoned_timestamp("submitted_at")).alias(
            "submitted", metadata=metadata
        )
        return (
            df.select(submitted, "probability")
            .groupBy(window("submitted", f"{self.window_days} days", "1 day"))
            .agg(*named_columns(**agg_exprs))
            .select(
                *named_columns(
                    window_start=utc_date("window.start"),
                    window_end=utc_date("window.end"),
                ),
                *agg_exprs,
            )
        )

    def _risk(self, on_time_df: DataFrame, metadata: dict | None = None) -> DataFrame:
        return self._windows(
            on_time_df,
            metadata,
            requests="count(*)",
            mean_probability="avg(probability)",
            high_risk_requests=f"count_if(probability >= {literal(self.threshold)})",
        )

    def route_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a deduplicated batch, and write its late requests and inputs to the late log."""
        batch_df = materialize(batch_df)
        late_df = batch_df.filter("inputs IS NOT NULL").select(
            *_ARRIVAL_COLUMNS, "inputs.*"
        )
        self._late().append(late_df, batch_id)
        self._arrivals().append(batch_df.select(*_ARRIVAL_COLUMNS), batch_id)

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        inputs_expr = (
            f"if({self._on_time()}, NULL, struct(customer_id, {', '.join(PREDICTORS)}))"
        )
        scored_df = self.model.score(feed).select(
            *_ARRIVAL_COLUMNS, *named_columns(inputs=inputs_expr)
        )
        deduplicated_df = deduplicate_ordered_feed(
            scored_df, "request_id", self.max_disorder
        )
        return deduplicated_df.writeStream.foreachBatch(self.route_batch)

    def start_closing(self, interval: str | None = None) -> StreamingQuery:
        """Start the window aggregation query, which reads the arrivals logged by ``start``."""
        watermark_delay = self.allowed_delay + self.max_disorder
        arrivals_df = with_arrival_watermark(
            self._arrivals().follow(), "arrived", watermark_delay
        )
        # Spark identifies the watermark column by its metadata. Copying it to the submission time
        # makes windows expire by arrival time, so a misdated request cannot advance the watermark.
        on_time_df = arrivals_df.filter(self._on_time("arrived"))
        window_writer = self._risk(
            on_time_df, arrivals_df.schema["arrived"].metadata
        ).writeStream
        writer = window_writer.foreachBatch(
            lambda df, batch_id: self._closed().append(materialize(df), batch_id)
        )
        return self._start(writer, "closing_progress", interval)

    def follow(self, feed: DataFrame, interval: str | None = None) -> None:
        ingest_query = self.start(feed, interval)
        if interval:
            await_any_and_stop_all(ingest_query, self.start_closing(interval))
        else:
            await_any_and_stop_all(ingest_query)
            await_any_and_stop_all(self.start_closing())

    def late_requests(self) -> DataFrame:
        return self._late().read()

    def unaccounted(self, delivered_df: DataFrame) -> DataFrame:
        """Return the distinct requests in the stored feed that are missing from the arrivals log.

        Once the job has caught up, this is empty unless files arrived too far out of order.
        """
        requests_df = delivered_df.select(
            "request_id", "submitted_at", "received_at"
        ).distinct()
        return requests_df.join(self._arrivals().read(), "request_id", "left_anti")

    def closed_windows(self) -> DataFrame:
        """Return final metrics for windows that can no longer receive on-time requests."""
        return self._closed().read()

    def open_windows(self) -> DataFrame:
        """Return provisional metrics for windows that start after the last closed window."""
        last_closed_start = (
            self.closed_windows().selectExpr("max(window_start)").first()[0]
        )
        on_time_df = self._arrivals().read().filter(self._on_time())
        if last_closed_start is None:
            return self._risk(on_time_df)
        recent_df = on_time_df.filter(
            f"submitted_at > TIMESTAMP_NTZ '{last_closed_start}'"
        )
        return self._risk(recent_df).filter(col("window_start") > last_closed_start)

    def windows(self) -> DataFrame:
        """Return every open or closed window that has requests, with its late request count."""
        late_counts_df = self._windows(self.late_requests(), late_requests="count(*)")
        metrics_df = self.closed_windows().unionByName(self.open_windows())
        joined_df = metrics_df.join(
            late_counts_df, ["window_start", "window_end"], "full"
        )
        return joined_df.fillna(0, ["requests", "high_risk_requests", "late_requests"])
