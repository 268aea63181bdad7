"""Test sequence scans and the time joins built on them against window functions and brute force."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stayscope.operators.reshape import create_constant_table
from stayscope.operators.sequences import (
    AdjacentValue,
    RunningAggregate,
    compute_block_numbers,
    over_sequences,
)
from stayscope.operators.time_joins import DIRECTIONS, as_of_join, trailing_window_join
from tests.compare import assert_rows

SCHEMA = "owner string, at timestamp_ntz, id bigint, value bigint"
ORDER_COLUMNS = ("at", "id")


def events(count: int, seed: int) -> list[tuple]:
    """Generate rows around the Unix epoch with many ties and nulls, half of them on one hot key."""
    rng = random.Random(seed)
    owners = [*["hot"] * 30, *[None] * 10, *map(str, range(20))]
    return [
        (
            rng.choice(owners),
            (
                datetime(1970, 1, 1) + timedelta(hours=rng.randint(-20, 20))
                if event_id % 50
                else None
            ),
            event_id,
            rng.randint(-9, 9) if rng.random() < 0.1 else None,
        )
        for event_id in range(count)
    ]


@pytest.mark.parametrize("count", [0, 1, 900])
@pytest.mark.usefixtures("like_a_cluster")
def test_scans_across_blocks_match_window_functions(spark, count):
    df = create_constant_table(spark, events(count, 1), SCHEMA)
    window = "OVER (PARTITION BY owner ORDER BY at, id"
    scans = {
        f"sum(value) {window})": RunningAggregate("sum", "value"),
        f"min(value) {window})": RunningAggregate("min", "value"),
        f"last(value, true) {window})": RunningAggregate("last", "value"),
        f"max(value) {window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)": RunningAggregate(
            "max", "value", with_own_row=False
        ),
        f"lag(value) {window})": AdjacentValue("value"),
        f"lead(value) {window})": AdjacentValue("value", following=True),
    }
    named_scans = {f"scan_{i}": scan for i, scan in enumerate(scans.values())}
    result_df = over_sequences(df, ["owner"], ORDER_COLUMNS, **named_scans)
    assert_rows(result_df, df.selectExpr("*", *scans).collect())


def test_hot_key_with_identical_timestamps_is_split_across_blocks(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS owner",
        "TIMESTAMP_NTZ '2024-10-01' AS at",
        "id",
    )
    block_sizes_df = df.groupBy(
        "owner", compute_block_numbers(df, ["owner"], ORDER_COLUMNS)
    ).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 8


def test_as_of_join_selects_latest_version_at_or_before_timestamp(abroad):
    left_rows = events(400, 2)
    versions = events(300, 3)

    def get_version_id_as_of(owner, ts):
        candidates = [
            (v[1] or datetime.min, v[2]) for v in versions if owner and v[0] == owner
        ]
        return max(
            (v for v in candidates if v[0] <= (ts or datetime.min)),
            default=(None, None),
        )[1]

    input_dfs = (
        create_constant_table(abroad, rows, SCHEMA) for rows in (left_rows, versions)
    )
    joined_df = as_of_join(*input_dfs, "owner", ORDER_COLUMNS, ORDER_COLUMNS, "version")
    assert_rows(
        joined_df.select("owner", "at", "id", "value", "version.id"),
        [(*row, get_version_id_as_of(*row[:2])) for row in left_rows],
    )


@pytest.mark.parametrize("direction", DIRECTIONS)
@pytest.mark.parametrize(
    ("tolerance", "same_instant"), [(None, True), (timedelta(hours=3), False)]
)
def test_as_of_join_matches_brute_force_in_every_direction(
    abroad, direction, tolerance, same_instant
):
    left_rows = events(400, 6)
    versions = events(150, 7)

    def find_closest_version_id(owner, ts):
        candidates = []
        for version_owner, version_ts, version_id, _ in versions:
            delta = (version_ts or datetime.min) - (ts or datetime.min)
            match_direction = "forward" if delta > timedelta(0) else "backward"
            allowed = (
                direction in (match_direction, "nearest") if delta else same_instant
            )
            within_tolerance = tolerance is None or (
                ts and version_ts and abs(delta) <= tolerance
            )
            if owner and version_owner == owner and allowed and within_tolerance:
                candidates.append((-abs(delta), -delta, version_id))
        return max(candidates)[2] if candidates else None

    input_dfs = (
        create_constant_table(abroad, rows, SCHEMA) for rows in (left_rows, versions)
    )
    join_options = direction, tolerance, same_instant
    joined_df = as_of_join(
        *input_dfs, "owner", ORDER_COLUMNS, ORDER_COLUMNS, "value", *join_options
    )
    assert joined_df.columns == ["owner", "at", "id", "value"]
    assert_rows(
        joined_df.select("id", "value.id"),
        [(row[2], find_closest_version_id(*row[:2])) for row in left_rows],
    )


@pytest.mark.parametrize("hours", [1, 7, 1000])
def test_trailing_window_join_counts_each_event_in_window_once(abroad, hours):
    left_rows = events(200, 4)
    event_rows = events(600, 5)
    period = timedelta(hours=hours)

    def compute_expected_aggregates(owner, ts):
        owner_events = [
            row for row in event_rows if owner and ts and row[0] == owner and row[1]
        ]
        window_values = [row[3] for row in owner_events if ts - period <= row[1] < ts]
        return len(window_values) or None, max(
            (v for v in window_values if v is not None), default=None
        )

    input_dfs = (
        create_constant_table(abroad, rows, SCHEMA) for rows in (left_rows, event_rows)
    )
    joined_df = trailing_window_join(
        *input_dfs,
        "owner",
        ORDER_COLUMNS,
        ORDER_COLUMNS,
        period,
        n=RunningAggregate("sum", "1"),
        top=RunningAggregate("max", "value"),
    )
    assert_rows(
        joined_df, [(*row, *compute_expected_aggregates(*row[:2])) for row in left_rows]
    )


def test_trailing_window_join_avoids_row_explosion_on_hot_key(spark):
    df = spark.range(150_000).selectExpr(
        "'hot' AS owner",
        "TIMESTAMP_NTZ '2024-10-01' + id * INTERVAL '1' SECOND AS at",
        "id",
    )
    joined_df = trailing_window_join(
        df,
        df,
        "owner",
        ORDER_COLUMNS,
        ORDER_COLUMNS,
        timedelta(9),
        n=RunningAggregate("sum", "1"),
    )
    assert joined_df.agg(F.sum("n")).first()[0] == 150_000 * 149_999 // 2


def test_invalid_arguments_raise_value_error(spark):
    df = create_constant_table(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="avg is not one of"):
        RunningAggregate("avg", "value")
    with pytest.raises(ValueError, match="positive length"):
        trailing_window_join(
            df, df, "owner", ORDER_COLUMNS, ORDER_COLUMNS, timedelta(0)
        )
    with pytest.raises(ValueError, match="sideways is not one of"):
        as_of_join(df, df, "owner", ORDER_COLUMNS, ORDER_COLUMNS, "version", "sideways")
