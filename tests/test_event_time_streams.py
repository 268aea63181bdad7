"""Test windows, sessions and alerts across micro-batch boundaries, failures and state expiry."""

import os
import random
import time
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayscope.operators.lateness import compare_feed_delays
from stayscope.operators.sessions import (
    describe_sessions,
    merge_sessions,
    to_single_request_sessions,
)
from stayscope.queries import feeds, feeds_sql, inputs
from stayscope.sources.batch_log import BatchLog
from stayscope.sources.keyed_table import KeyedTable
from stayscope.streaming.alerts import RiskAlerting
from stayscope.streaming.feeds import read_requests, read_updates
from stayscope.streaming.sessions import SessionTracking
from stayscope.streaming.windows import SlidingRiskMonitor
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import START, customer, request, update

TABLES = made_up.make_event_stream_tables()


class FileStreamHarness:
    """Write files to a source directory in order and run a streaming job over them."""

    def __init__(self, job, name: str) -> None:
        self.job = job
        self.name = name
        self.folder = Path(job.folder, "feed")
        self.folder.mkdir()

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            file_index = len(os.listdir(self.folder))
            pq.write_table(
                made_up.to_arrow_table(self.name, rows),
                self.folder / f"{file_index}.parquet",
            )
            os.utime(
                self.folder / f"{file_index}.parquet", (time.time() + file_index,) * 2
            )
        read_stream = read_requests if self.name == "score_requests" else read_updates
        self.job.catch_up(
            read_stream(self.job.spark, str(self.folder), files_per_batch=1)
        )

    def deliver_during_outage(
        self, rows: list[dict], target_class: type, method_name: str
    ) -> None:
        """Deliver ``rows`` and fail the job right after its first call to ``method_name``."""
        original_method = getattr(target_class, method_name)

        def call_then_fail(*args):
            original_method(*args)
            raise OSError("made-up outage")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target_class, method_name, call_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                self.deliver(rows)


@pytest.fixture(scope="module")
def model(spark, eventful_dir):
    return inputs.load_saved_model(spark, eventful_dir)


def count_state_rows(job, checkpoint_name: str) -> int:
    return (
        job.spark.read.format("statestore")
        .load(f"{job.folder}/{checkpoint_name}")
        .count()
    )


def test_each_request_is_counted_or_marked_late_exactly_once(
    abroad, eventful_dir, model, tmp_path
):
    rows = TABLES["score_requests"]
    job = SlidingRiskMonitor(abroad, str(tmp_path), model)
    feed = FileStreamHarness(job, "score_requests")
    tie_index = next(
        n
        for n in range(200, 300)
        if rows[n]["received_at"] == rows[n - 2]["received_at"]
    )
    feed.deliver(rows[:tie_index])
    feed.deliver_during_outage(rows[tie_index - 20 :], BatchLog, "append")
    feed.deliver()

    assert_matches_sql(job.windows(), feeds_sql.STREAM_SLIDING_RISK, eventful_dir)
    expected_late = {
        (row["request_id"], row["customer_id"], row["contract"])
        for row in rows
        if row["received_at"] - row["submitted_at"] > timedelta(hours=24)
    }
    assert_rows(
        job.late_requests().select("request_id", "customer_id", "contract"),
        expected_late,
    )
    assert (
        count_state_rows(job, "progress") < 10
        and count_state_rows(job, "closing_progress") <= 8
    )


def test_feed_lateness_matches_sql_at_microsecond_precision(abroad, eventful_dir):
    lateness = feeds.feed_lateness(abroad, eventful_dir)
    assert_matches_sql(lateness, feeds_sql.FEED_LATENESS, eventful_dir)


def test_feed_lateness_matches_hand_computed_values(spark):
    def make_request(request_id, submitted_hour, received_hour):
        hour_offsets = {"submitted_at": submitted_hour, "received_at": received_hour}
        return request(
            request_id,
            {name: START + timedelta(hours=h) for name, h in hour_offsets.items()},
        )

    rows = [
        *[make_request(1, 0, 1)] * 3,
        make_request(2, 0, 1.01),
        make_request(3, 900, 2.5),
        make_request(4, -1, 3),
    ]
    empty_updates = made_up.table(spark, "subscriber_updates", [])
    tables = made_up.table(spark, "score_requests", rows), empty_updates
    expected = [("requests", 1, 4, 2, 0.5, 2), ("requests", 2, 4, 1, 0.25, 3)]
    assert_rows(compare_feed_delays(*tables, [2, 1, 2]), expected)
    with pytest.raises(ValueError, match="at least one hour"):
        compare_feed_delays(*tables, [0])


def test_window_closes_when_allowed_lateness_expires(abroad, model, tmp_path):
    job = SlidingRiskMonitor(abroad, str(tmp_path), model, window_days=1)
    feed = FileStreamHarness(job, "score_requests")
    epsilon = timedelta(microseconds=1)

    def make_request(request_id, submitted_offset, received_offset):
        return request(
            request_id,
            {
                "submitted_at": START + submitted_offset,
                "received_at": START + received_offset,
            },
        )

    day, two_days = timedelta(1), timedelta(2)
    future_dated_request = make_request(2, timedelta(400), two_days - epsilon)
    feed.deliver([make_request(1, epsilon, epsilon), future_dated_request])
    assert job.closed_windows().collect() == []
    feed.deliver(
        [
            make_request(3, day - epsilon, two_days - epsilon),
            make_request(4, day - epsilon, two_days),
        ]
    )
    assert_rows(
        job.closed_windows().select("window_start", "requests"), [(START.date(), 2)]
    )
    assert_rows(
        job.windows().select("window_end", "requests", "late_requests"),
        [(date(2024, 10, 2), 2, 1), (date(2025, 11, 6), 1, 0)],
    )


@pytest.mark.parametrize(
    "max_disorder, missed", [(timedelta(0), [2]), (timedelta(3), [])]
)
def test_out_of_order_file_is_counted_or_reported_as_unaccounted(
    abroad, model, tmp_path, max_disorder, missed
):
    job = SlidingRiskMonitor(abroad, str(tmp_path), model, max_disorder=max_disorder)
    feed = FileStreamHarness(job, "score_requests")
    for request_id, timestamp in [(1, START + timedelta(2)), (2, START)]:
        feed.deliver(
            [request(request_id, {"submitted_at": timestamp, "received_at": timestamp})]
            * 2
        )
    unaccounted = job.unaccounted(abroad.read.parquet(str(feed.folder)))
    assert [row.request_id for row in unaccounted.collect()] == missed
    assert sum(row.requests for row in job.windows().collect()) == 7 * (2 - len(missed))


def test_batch_and_streaming_sessions_match(abroad, eventful_dir, model, tmp_path):
    rows = random.Random(6).sample(
        TABLES["score_requests"], len(TABLES["score_requests"])
    )
    job = SessionTracking(abroad, str(tmp_path), model)
    feed = FileStreamHarness(job, "score_requests")
    feed.deliver(rows[:200])
    feed.deliver_during_outage(rows[150:400], KeyedTable, "upsert")
    feed.deliver(rows[400:] + rows[:20])

    scored_df = model.score(inputs.requests(abroad, eventful_dir).distinct())
    for sessions in (
        job.sessions(),
        describe_sessions(merge_sessions(to_single_request_sessions(scored_df))),
    ):
        assert_matches_sql(sessions, feeds_sql.STREAM_REQUEST_SESSIONS, eventful_dir)


def test_late_request_merges_two_sessions(abroad, model, tmp_path):
    job = SessionTracking(abroad, str(tmp_path), model, gap=timedelta(hours=1))
    feed = FileStreamHarness(job, "score_requests")

    def get_session_spans():
        return job.sessions().selectExpr(
            "hour(session_start)", "hour(session_end)", "requests"
        )

    feed.deliver([request(hour, customer(), hour) for hour in (0, 2, 3, 9)])
    assert_rows(get_session_spans(), [(0, 0, 1), (2, 3, 2), (9, 9, 1)])
    feed.deliver([request(1, customer(), 1)])
    assert_rows(get_session_spans(), [(0, 3, 4), (9, 9, 1)])
    assert len(pq.read_table(next(tmp_path.glob("sessions/*2-changes")))) == 2


def test_alerts_are_consistent_across_batches_and_restarts(
    abroad, eventful_dir, model, tmp_path
):
    rows = TABLES["subscriber_updates"]
    job = RiskAlerting(abroad, str(tmp_path), model)
    feed = FileStreamHarness(job, "subscriber_updates")
    job.start_from(inputs.subscribers(abroad, eventful_dir))
    feed.deliver_during_outage(rows[:250], BatchLog, "append")
    feed.deliver()
    initial_alerts = set(job.alerts().collect())
    feed.deliver_during_outage(rows[230:385], KeyedTable, "upsert")
    job.start_from(inputs.subscribers(abroad, eventful_dir))
    feed.deliver(rows[385:] + rows[:30])

    assert_matches_sql(job.alerts(), feeds_sql.STREAM_RISK_ALERTS, eventful_dir)
    alerts = set(job.alerts().collect())
    assert initial_alerts < alerts and {row.alert for row in alerts} == {
        "raised",
        "cleared",
        "overdue",
    }


def test_timeout_fires_once_when_any_update_advances_time_past_deadline(
    abroad, model, tmp_path
):
    job = RiskAlerting(
        abroad, str(tmp_path), model, 0.0, overdue_after=timedelta(hours=5)
    )
    null_id_batches = [[update(hour, customer(None), hour)] for hour in (5, 6, 7)]
    FileStreamHarness(job, "subscriber_updates").deliver(
        [update(1, customer()), *null_id_batches[0]], *null_id_batches[1:]
    )
    alerts = abroad.read.parquet(f"{tmp_path}/alerts")
    assert_rows(
        alerts.selectExpr("alert", "hour(alert_at)", "batch_id"),
        [("raised", 0, 0), ("overdue", 5, 1)],
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.stream_sliding_risk,
        feeds.stream_request_sessions,
        feeds.stream_risk_alerts,
    ],
)
def test_empty_feeds_produce_empty_tables(abroad, tmp_path, query):
    tables = TABLES | {"subscriber_updates": [], "score_requests": []}
    assert query(abroad, made_up.write_tables(tmp_path, tables)).collect() == []
