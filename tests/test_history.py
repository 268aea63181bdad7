"""Tests for change history, point-in-time lookups, churn warnings and the revenue bridge."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from stayscope.checks import DataCheckError
from stayscope.functions.money import round_to_cents
from stayscope.operators.history import audit_record_freshness
from stayscope.operators.reshape import create_constant_table
from stayscope.plans.history import check_bridge, export_history, export_revenue_bridge
from stayscope.queries import feeds_sql, history, history_sql, inputs
from stayscope.schema import SNAPSHOT_COLUMNS
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows, read_published, read
from tests.made_up import CHURNED_FIELDS, START, customer, update


@pytest.mark.parametrize(
    "name",
    [
        "monthly_revenue_bridge",
        "point_in_time_requests",
        "churn_warning_lookback",
        "request_outcomes",
        "request_record_staleness",
    ],
)
def test_ties_and_boundaries_match_sql_in_any_time_zone(abroad, eventful_dir, name):
    query = getattr(history, name)
    sql = getattr(history_sql, name.upper())
    assert_matches_sql(query(abroad, eventful_dir), sql, eventful_dir)


def test_current_versions_match_merged_records(abroad, eventful_dir, tmp_path):
    result_df = history.customer_change_history(abroad, eventful_dir, str(tmp_path))
    assert_matches_sql(result_df, history_sql.CUSTOMER_CHANGE_HISTORY, eventful_dir)
    current_df = abroad.read.parquet(f"{tmp_path}/history").filter("is_current")
    merged_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({feeds_sql.MERGE_SUBSCRIBER_UPDATES})"
    )
    assert_matches_sql(
        current_df.select(*SNAPSHOT_COLUMNS, "update_id"), merged_sql, eventful_dir
    )
    updates = read(eventful_dir, "subscriber_updates")
    null_key_update_ids = set(updates.update_id[updates.customer_id.isna()])
    assert sorted(read_published(tmp_path, "quarantine").update_id) == sorted(
        null_key_update_ids
    )


def test_freshness_audit_ignores_superseded_updates_and_defers_future_dated_updates(
    spark, eventful_dir
):
    def make_received_update(update_id, customer_id, changed_hour, received_hour):
        arrival = {"received_at": START + timedelta(hours=received_hour)}
        return update(update_id, customer(customer_id), changed_hour) | arrival

    update_specs = [(1, "a", 1, 6), (2, "a", 3, 4), (3, "a", 9, 0), (4, "new", 1, 25)]
    request_specs = [
        ("a", 0),
        ("a", 3),
        ("a", 4),
        ("a", 7),
        ("a", 9),
        ("new", 0),
        ("new", 1),
        (None, 9),
    ]
    requests = [
        made_up.request(n, customer(customer_id), hour)
        for n, (customer_id, hour) in enumerate(request_specs)
    ]
    result_df = audit_record_freshness(
        made_up.table(spark, "score_requests", requests * 2),
        made_up.table(spark, "subscribers", [customer("a")]),
        made_up.table(
            spark,
            "subscriber_updates",
            [make_received_update(*spec) for spec in update_specs * 2],
        ),
        inputs.load_saved_model(spark, eventful_dir),
    )
    columns = (
        "request_id",
        "knowledge",
        "update_id",
        "known_update_id",
        "days_until_known",
    )
    expected = [
        (0, "current", None, None, None),
        (1, "stale", 2, None, 1 / 24),
        (2, "current", 2, 2, None),
        (3, "current", 2, 2, None),
        (4, "current", 3, 3, None),
        (5, "no_record", None, None, None),
        (6, "missing", 4, None, 1.0),
        (7, "no_record", None, None, None),
    ]
    assert_rows(result_df.select(*columns), expected)


def test_history_matches_hand_computed_versions(spark, tmp_path):
    updated_customer = customer("a", monthly_charge=60.0, offer="Starter Deal")
    updates = [
        update(9, updated_customer, 2),
        update(8, updated_customer, 2),
        update(1, customer("a"), 3),
    ] * 2
    versions_df = export_history(
        made_up.table(spark, "subscribers", [customer("a")]),
        made_up.table(spark, "subscriber_updates", updates),
        str(tmp_path),
    )
    hour_2 = START + timedelta(hours=2)
    hour_3 = START + timedelta(hours=3)
    assert_rows(
        versions_df.drop(*SNAPSHOT_COLUMNS),
        [
            (1, None, None, hour_2, False, None),
            (2, 8, hour_2, hour_2, False, "monthly_charge,offer"),
            (3, 9, hour_2, hour_3, False, ""),
            (4, 1, hour_3, None, True, "monthly_charge,offer"),
        ],
    )


def test_round_to_cents_uses_decimal_rounding_without_overflow(spark):
    cases = {1.005: "1.01", -2.675: "-2.68", 0.004: "0", 9_999_999_999_999.996: "1e13"}
    invalid_amounts = [None, 1e13, -1e300, float("nan"), float("inf")]
    amounts_df = create_constant_table(
        spark, ([x] for x in [*cases, *invalid_amounts]), "x double"
    )
    rounded = [row[0] for row in amounts_df.selectExpr(round_to_cents("x")).collect()]
    assert rounded == [*map(Decimal, cases.values()), *[None] * len(invalid_amounts)]


def _make_update(
    number: int, changed_at: datetime, customer_id: str | None, **overrides: object
) -> dict:
    return update(number, customer(customer_id, **overrides)) | {
        "changed_at": changed_at
    }


def test_revenue_bridge_matches_hand_computed_values_with_unchanged_month(
    spark, tmp_path
):
    december = datetime(2024, 12, 1)
    snapshot = [
        *map(customer, "abc"),
        customer("d", monthly_charge=None),
        customer("e", **CHURNED_FIELDS),
    ]
    updates = [
        _make_update(1, START, "a", **CHURNED_FIELDS),
        _make_update(2, START, "a", monthly_charge=50.105),
        _make_update(3, START, "b", monthly_charge=1e13),
        _make_update(4, december, "c", **CHURNED_FIELDS),
        _make_update(5, december, "e", monthly_charge=-1.0),
        _make_update(6, datetime(2030, 1, 1), None),
    ]
    bridge_df = export_revenue_bridge(
        made_up.table(spark, "subscribers", snapshot),
        made_up.table(spark, "subscriber_updates", updates * 2),
        str(tmp_path),
    )
    expected = {
        10: "150 0 0.11 50 0 100.11",
        11: "100.11 0 0 0 0 100.11",
        12: "100.11 -1 0 0 50 49.11",
    }
    assert_rows(
        bridge_df,
        [
            (date(2024, month, 1), 4, 4, *map(Decimal, row.split()))
            for month, row in expected.items()
        ],
    )
    assert {dtype for _, dtype in bridge_df.dtypes[3:]} == {"decimal(38,2)"}
    assert read_published(tmp_path, "report").to_dict("records") == [
        {"null_amounts": 1, "oversized_amounts": 1}
    ]
    with pytest.raises(DataCheckError, match="every month balances"):
        check_bridge(bridge_df.withColumn("upgrades", expr("upgrades + 0.01")))
    with pytest.raises(DataCheckError, match="opens with the last close"):
        check_bridge(bridge_df.filter("month(month_start) <> 11"))


@pytest.mark.parametrize("partitions", [1, 7])
def test_revenue_is_exact_beyond_double_precision_for_any_partitioning(
    spark, tmp_path, partitions
):
    snapshot_df = spark.range(30_000, numPartitions=partitions).selectExpr(
        "string(id) AS customer_id",
        "'No' AS churn_label",
        "if(id % 2 = 0, 9999999999999.99D, 0.07D) AS monthly_charge",
    )
    updates_df = made_up.table(
        spark, "subscriber_updates", [update(1, customer("new"))]
    )
    month_row = export_revenue_bridge(snapshot_df, updates_df, str(tmp_path)).first()
    assert month_row.closing_revenue == 15_000 * Decimal("10000000000000.06") + 50


def test_empty_feeds_produce_only_snapshot_records(spark, tmp_path):
    tables = made_up.make_event_stream_tables() | {
        "subscriber_updates": [],
        "score_requests": [],
    }
    input_dir = made_up.write_tables(tmp_path, tables)
    assert (
        history.customer_change_history(spark, input_dir).filter("is_current").count()
        == 60
    )
    assert history.monthly_revenue_bridge(spark, input_dir).collect() == []
    assert history.point_in_time_requests(spark, input_dir).collect() == []
    assert history.churn_warning_lookback(spark, input_dir).collect() == []
