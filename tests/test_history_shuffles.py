"""Tests that records with unique keys bypass the history shuffles without affecting versions."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from stayscope.operators import history, repeats
from stayscope.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, UPDATE_SCHEMA
from tests.compare import assert_rows

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)
HISTORY_COLUMNS = (
    "customer_id",
    "version",
    "update_id",
    "valid_to",
    "is_current",
    "changed_columns",
)


def record(customer_id, contract=None):
    fields = {"customer_id": customer_id, "contract": contract}
    return tuple(map(fields.get, SNAPSHOT_COLUMNS))


def build_history(spark, customer_ids, updates):
    update_rows = [
        (update_id, ts, ts, *record(*values)) for update_id, ts, *values in updates
    ]
    return history.build_change_history(
        spark.createDataFrame(map(record, customer_ids), SNAPSHOT_SCHEMA),
        spark.createDataFrame(update_rows, UPDATE_SCHEMA),
    )


def test_sorts_only_changed_customers_and_deduplicates_only_redelivered_updates(
    spark, monkeypatch
):
    sort_spy = Mock(wraps=history.over_sequences)
    dedup_spy = Mock(wraps=history._once_each)
    monkeypatch.setattr(history, "over_sequences", sort_spy)
    monkeypatch.setattr(history, "_once_each", dedup_spy)
    updates = [(1, MAY, "7", "One Year"), *[(2, JUNE, "7", "Two Year")] * 2]
    assert build_history(spark, map(str, range(500)), updates).count() == 502
    assert [row.customer_id for row in sort_spy.call_args.args[0].collect()] == [
        "7"
    ] * 3
    assert [row.update_id for row in dedup_spy.call_args.args[0].collect()] == [2, 2]


@pytest.mark.parametrize("words", [1, repeats.SIEVE_WORDS])
def test_edge_case_versions_are_unaffected_by_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "SIEVE_WORDS", words)
    duplicated_ids = list(map(str, range(300)))
    updates = [
        *[(1, MAY, "changed", "One Year")] * 2,
        *[(None, JUNE, "changed", "One Year")] * 2,
        (2, MAY, "new"),
        (3, MAY, None),
    ]
    assert_rows(
        build_history(
            spark, ["", "changed", None, *duplicated_ids, *duplicated_ids], updates
        ).select(*HISTORY_COLUMNS),
        [
            ("", 1, None, None, True, None),
            ("changed", 1, None, MAY, False, None),
            ("changed", 2, 1, JUNE, False, "contract"),
            ("changed", 3, None, None, True, ""),
            ("new", 1, 2, None, True, None),
            *((key, 1, None, None, True, None) for key in duplicated_ids),
            *((key, 2, None, None, True, "") for key in duplicated_ids),
        ],
    )


def test_empty_tables_have_no_history(spark):
    assert build_history(spark, [], []).collect() == []
