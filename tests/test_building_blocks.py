"""Tests for shared utilities: ordering, quantiles, lookup joins, SQL literals and data checks."""

import math
import random
from itertools import accumulate, groupby
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, spark_partition_id

from stayscope.checks import DataCheckError, expect, require_unique_customers
from stayscope.functions.bands import Bands
from stayscope.functions.sql import literal
from stayscope.operators import array_sums, ordering
from stayscope.operators.joins import join_lookup
from stayscope.operators.quantiles import compute_exact_quantiles
from stayscope.operators.reshape import create_constant_table
from stayscope.session import map_concurrently
from stayscope.sources.outputs import publish, read_csv, publish_and_read_first
from stayscope.storage import get_shared_folder
from tests.compare import assert_rows, index_by, read_published


@pytest.mark.usefixtures("like_a_cluster")
def test_running_totals_carry_across_blocks_for_large_small_and_null_groups(spark):
    rng = random.Random(0)
    teams = ["large"] * 300 + [None] * 150 + [f"small {n // 3}" for n in range(90)]
    rows = [(team, -i, rng.randint(-5, 9)) for i, team in enumerate(teams)]
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        sums = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    df = create_constant_table(
        spark, rng.sample(rows, len(rows)), "team string, key int, amount int"
    )
    assert_rows(
        ordering.add_running_totals(df, [desc("key")], ["amount"], ["team"]), expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_ties_on_leading_sort_key_are_distributed_across_blocks(spark):
    df = spark.range(4000).selectExpr("id", "0.5D AS score")
    sizes = ordering.ordered_blocks(df, ["score", "id"]).groupBy(ordering.BLOCK).count()
    assert max(row["count"] for row in sizes.collect()) < 1000


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_consecutive_across_blocks(spark, size):
    df = spark.range(size).selectExpr("id", "nullif(id % 3, 0) AS tier")
    expected = sorted(range(size), key=lambda n: (n % 3, -n))
    assert_rows(
        ordering.add_row_numbers(df, ["tier", desc("id")], "place"),
        [
            (n, n % 3 or None, row_number)
            for row_number, n in enumerate(expected, start=1)
        ],
    )


def test_running_totals_on_empty_input(spark):
    assert ordering.add_running_totals(spark.range(0), ["id"], ["id"]).collect() == []


@pytest.mark.parametrize("count", [3, ordering.SHORT_LIST + 5])
def test_take_top_rows_with_small_and_large_limits(spark, count):
    top_df = ordering.take_top_rows(spark.range(2000), [desc("id")], count)
    assert_rows(top_df, [(n,) for n in range(2000 - count, 2000)])


@pytest.mark.usefixtures("like_a_cluster")
def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(1)
    groups = {
        "one": [7.0],
        "two": [-1.0, 4.0],
        "ties": [0.0] * 200 + [rng.uniform(-9, 9) for _ in range(301)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    probs = {"low": 0, "tail": 0.05, "middle": 0.5, "upper": 0.9, "high": 1}
    df = create_constant_table(
        spark, [*rows, ("nothing", None)], "name string, x double"
    )
    assert_rows(
        compute_exact_quantiles(df, ["x"], probs, within=["name"]),
        [
            (name, "x", len(x), *np.quantile(x, list(probs.values())))
            for name, x in groups.items()
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_non_broadcast_lookup_join_distributes_hot_and_null_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = df.filter("key < 5000").groupBy("key").count()
    joined = join_lookup(df, lookup_df, ["key"], weight="count").withColumn(
        "task", spark_partition_id()
    )
    rows_by_id = index_by(joined, "id")
    expected = [
        2000 if n % 3 == 0 else 1 if n % 3 == 2 and n < 5000 else None
        for n in range(6000)
    ]
    assert [rows_by_id[n]["count"] for n in range(6000)] == expected
    assert max(np.bincount([row.task for row in rows_by_id.values()])) < 1000


def test_literals_round_trip_through_sql_parser(spark):
    # Synthetic inputs covering escaping, variable substitution and SQL injection.
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "' OR 1=1 --",
        "–\n📶",
        "",
        None,
    ]
    values += [0.1 + 0.2, -1e-300, math.inf, -7, 2**62, True]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_bands_require_ascending_boundaries_and_enough_labels():
    with pytest.raises(ValueError):
        Bands("x", (2, 1), ("a", "b", "c"))
    with pytest.raises(ValueError):
        Bands("x", (1, 2), ("a", "b"))


def test_expect_reports_all_failed_checks(spark):
    checks = {
        "small": "every(id < 2)",
        "whole": "count(*) = 3",
        "odd": "every(id % 2 = 1)",
    }
    with pytest.raises(DataCheckError, match="small; odd$"):
        expect(spark.range(3), "numbers", checks)


@pytest.mark.parametrize(
    ("ids", "complaint"),
    [(["a", "a"], "unique"), (["a", None], "present"), (["a"], "are 2")],
)
def test_require_unique_customers_rejects_duplicates_nulls_and_wrong_count(
    spark, ids, complaint
):
    with pytest.raises(DataCheckError, match=complaint):
        require_unique_customers(
            create_constant_table(spark, zip(ids), "customer_id string"), "ids", 2
        )


def test_publish_csv_preserves_text_and_overwrites_only_target_table(spark, tmp_path):
    rows = [("00357", 1), (" Yes ", 2), ('say "no", then\nleave', 3), (None, 4)]
    df = create_constant_table(spark, rows, "text string, number int")
    (tmp_path / "notes.txt").write_text("kept")
    publish(str(tmp_path), csv={"table": df})
    publish(str(tmp_path), csv={"table": df})
    assert_rows(read_csv(spark, f"{tmp_path}/table", df.schema), rows)
    assert (tmp_path / "notes.txt").exists()


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    published = publish_and_read_first(str(tmp_path), numbers=spark.range(3))
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        publish_and_read_first(
            str(tmp_path),
            numbers=published.filter("assert_true(id < 2, 'made-up fault') IS NULL"),
        )
    assert sorted(read_published(tmp_path, "numbers").id) == [0, 1, 2]


def _mock_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = _mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_cluster_session({}, []))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [5, 1, 3]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("collected_bytes", [array_sums.COLLECTED_BYTES, 0])
def test_array_sums_match_for_collect_and_tree_aggregation(
    spark, monkeypatch, collected_bytes
):
    for name, value in {
        "COLLECTED_BYTES": collected_bytes,
        "FAN_IN": 3,
        "SLICE_CELLS": 4,
    }.items():
        monkeypatch.setattr(array_sums, name, value)
    pattern = np.arange(6.0).reshape(2, 3)
    total = array_sums.sum_over_batches(
        spark.range(5, numPartitions=7),
        lambda batch: batch[0].sum().as_py() * pattern,
        (2, 3),
    )
    assert total.tolist() == (10 * pattern).tolist()
