"""Test merges and streams with late, duplicate and out-of-order data and mid-batch failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayscope.operators.reshape import create_constant_table
from stayscope.plans.refresh import CustomerStore
from stayscope.queries import feeds, feeds_sql, inputs
from stayscope.sources.keyed_table import KeyedTable
from stayscope.storage import Location, materialize
from stayscope.streaming import updates
from stayscope.streaming.feeds import (
    STATE_STORE_SETTINGS,
    read_requests,
    read_updates,
    deduplicate_within_arrow_batches,
)
from stayscope.streaming.requests import DailyRiskMonitor, RequestScoring
from stayscope.streaming.updates import Rescoring, UpdateValidation
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows

TABLES = made_up.make_edge_case_tables()
NULL_CUSTOMER_UPDATE_IDS = {
    (u["update_id"],) for u in TABLES["subscriber_updates"] if u["customer_id"] is None
}


def _write_feed_part(table_name: str, feed_dir: Path, part: int) -> str:
    """Write a random third of a feed to one file. The three parts overlap and cover all rows."""
    rows = random.Random(4).sample(TABLES[table_name], len(TABLES[table_name]))
    feed_dir.mkdir(exist_ok=True)
    path = feed_dir / f"{part}.parquet"
    pq.write_table(made_up.to_arrow_table(table_name, rows[part::3] + rows[:20]), path)
    return str(path)


def _run_with_batch_replay(job, read_stream, table_name: str, feed_dir: Path) -> None:
    """Process one file, delete its commit to force a replay, then restart with two more files."""
    _write_feed_part(table_name, feed_dir, 0)
    job.catch_up(read_stream(job.spark, str(feed_dir)))
    for commit in Path(job.folder, "progress", "commits").iterdir():
        commit.unlink()
    _write_feed_part(table_name, feed_dir, 1)
    _write_feed_part(table_name, feed_dir, 2)
    job.catch_up(read_stream(job.spark, str(feed_dir), files_per_batch=1))


def _simulate_outage(*_, **__):
    raise OSError("made-up outage")


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return inputs.load_saved_model(spark, awkward_dir)


def test_requests_are_scored_exactly_once(spark, awkward_dir, model, tmp_path):
    job = RequestScoring(spark, f"{tmp_path}/job", model)
    _run_with_batch_replay(job, read_requests, "score_requests", tmp_path / "feed")
    scores = job.scores().drop("request_date")
    assert_matches_sql(scores, feeds_sql.STREAM_SCORE_REQUESTS, awkward_dir)
    assert "RocksDB" in (tmp_path / "job/progress/offsets/0").read_text()
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_SETTINGS)


def test_late_requests_update_utc_daily_aggregates(spark, awkward_dir, model, tmp_path):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    job = DailyRiskMonitor(auckland_session, f"{tmp_path}/job", model)
    _run_with_batch_replay(job, read_requests, "score_requests", tmp_path / "feed")
    assert_matches_sql(job.days(), feeds_sql.STREAM_DAILY_RISK, awkward_dir)


def test_rescoring_uses_only_latest_update(spark, awkward_dir, model, tmp_path):
    job = Rescoring(spark, f"{tmp_path}/job", model)
    _run_with_batch_replay(job, read_updates, "subscriber_updates", tmp_path / "feed")
    scores = job.scores().drop("changed_at")
    assert_matches_sql(scores, feeds_sql.STREAM_RESCORE_UPDATES, awkward_dir)
    assert_rows(job.quarantined().select("update_id"), NULL_CUSTOMER_UPDATE_IDS)


def test_each_update_is_written_to_one_table_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = UpdateValidation(spark, f"{tmp_path}/job")
    feed_dir = tmp_path / "feed"
    _write_feed_part("subscriber_updates", feed_dir, 0)
    original_publish = updates.publish

    def fail_between_table_writes(folder, **tables):
        (original_publish if folder.endswith("accepted") else _simulate_outage)(
            folder, **tables
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(updates, "publish", fail_between_table_writes)
        job.catch_up(read_updates(spark, str(feed_dir)))
    _write_feed_part("subscriber_updates", feed_dir, 1)
    _write_feed_part("subscriber_updates", feed_dir, 2)
    job.catch_up(read_updates(spark, str(feed_dir), files_per_batch=1))
    assert_matches_sql(job.verdicts(), feeds_sql.STREAM_VALIDATE_UPDATES, awkward_dir)


def test_arrow_batch_deduplication_sends_only_id_to_python(spark):
    feed = spark.range(0, 3000, 1, 2).selectExpr("IF(id % 3 = 0, 0, id)", "-id")
    deduplicated_df = deduplicate_within_arrow_batches(
        materialize(feed.toDF("update_id", "wide")), "update_id"
    )
    expected = [(0, 0), (0, -1500), *((n, -n) for n in range(3000) if n % 3)]
    assert_rows(deduplicated_df, expected)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
    (python_eval_node,) = [node for node in plan if "EvalPython" in node]
    assert "update_id" in python_eval_node and "wide" not in python_eval_node


def test_stream_reads_new_files_from_initially_empty_directory(
    spark, awkward_dir, tmp_path
):
    data_dir = made_up.write_tables(tmp_path, {"model_terms": TABLES["model_terms"]})
    feed_dir = tmp_path / "score_requests.parquet"
    feed_dir.mkdir()
    assert feeds.stream_score_requests(spark, data_dir, f"{tmp_path}/job").count() == 0
    for part in range(3):
        _write_feed_part("score_requests", feed_dir, part)
    scores = feeds.stream_score_requests(spark, data_dir, f"{tmp_path}/job")
    assert_matches_sql(scores, feeds_sql.STREAM_SCORE_REQUESTS, awkward_dir)


def test_incremental_merge_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = CustomerStore(spark, f"{tmp_path}/store")
    snapshot = inputs.subscribers(spark, awkward_dir)
    batches = [
        spark.read.parquet(_write_feed_part("subscriber_updates", tmp_path, n))
        for n in range(3)
    ]
    store.start_from(snapshot)
    store.merge(batches[2])
    rows_before_failure = store.customers().collect()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Location, "touch", _simulate_outage)
        store.merge(batches[0])
    assert_rows(store.customers(), rows_before_failure)

    store.start_from(snapshot)
    for batch in batches:
        store.merge(batch)
    assert_matches_sql(
        store.customers(), feeds_sql.MERGE_SUBSCRIBER_UPDATES, awkward_dir
    )
    assert_rows(store.quarantined().select("update_id"), NULL_CUSTOMER_UPDATE_IDS)


def test_keyed_table_compaction_keeps_latest_rows(spark, tmp_path):
    schema = "key string, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, "key", ["version"], compact_after=2
    )
    assert table.read().collect() == []
    for batch in (
        [("a", 5), ("a", 1)],
        [("b", 2)],
        [("c", 3)],
        [("a", 4), ("b", 2), ("c", 9)],
    ):
        table.upsert(create_constant_table(spark, batch, schema))
    assert_rows(table.read(), [("a", 5), ("b", 2), ("c", 9)])
    assert len(table.superseded()) == 3
    assert not [
        f for f in table.read().inputFiles() for old in table.superseded() if old in f
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    schema = "key bigint, version bigint"
    table = KeyedTable(spark, str(tmp_path), schema, "key", ["version"])
    table.replace(spark.range(100_000).selectExpr("id AS key", "0L AS version"))
    base_files = set(table.read().inputFiles())
    table.upsert(create_constant_table(spark, [], schema))
    assert set(table.read().inputFiles()) == base_files
    for batch in range(1, 51):
        table.upsert(create_constant_table(spark, [(batch % 40, batch)], schema))
    assert base_files < set(table.read().inputFiles()) and len(table.superseded()) > 32
    assert table.read().count() == 100_000
    assert_rows(
        table.read().filter("version > 0"),
        [(batch % 40, batch) for batch in range(11, 51)],
    )
