"""Watermark tuning: estimate late records and state size for candidate delays from a stored feed.

A longer watermark delay drops fewer late rows but keeps more IDs in deduplication state.
Rows are pre-aggregated by arrival hour and lateness, so all delays are evaluated in a single pass.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.sql import literal, named_columns, total
from stayscope.functions.times import epoch_microseconds, microseconds
from stayscope.operators.ordering import add_running_totals
from stayscope.operators.reshape import cross_join_settings, union_tables
from stayscope.operators.time_joins import Timing
from stayscope.schema import REQUEST_ORDER, UPDATE_ORDER
from stayscope.storage import materialize

DELAY_HOURS = (1, 6, 24, 72, 168, 720)

_HOUR_MICROS = microseconds(timedelta(hours=1))
_FEED_DELAY_KEYS = ["feed", "delay_hours"]


def _floor_hours_sql(micros: str) -> str:
    return f"(({micros} - pmod({micros}, {_HOUR_MICROS})) DIV {_HOUR_MICROS})"


def count_hourly_arrivals(
    feed: DataFrame, feed_name: str, event_order: Timing
) -> DataFrame:
    """Count distinct ``records`` by arrival ``hour`` and ``wait`` (hours late, rounded up)."""
    require_columns(feed, [*event_order, "received_at"], "measuring lateness")
    event_micros, received_micros = map(
        epoch_microseconds, (f"`{event_order[0]}`", "received_at")
    )
    group_columns = named_columns(
        feed=literal(feed_name),
        hour=_floor_hours_sql(received_micros),
        wait=f"-{_floor_hours_sql(f'{event_micros} - {received_micros}')}",
    )
    timestamped = feed.select(*event_order, "received_at").dropna(
        subset=[event_order[0], "received_at"]
    )
    return (
        timestamped.distinct()
        .groupBy(*group_columns)
        .agg(*named_columns(records="count(*)"))
    )


def compare_delays(
    arrivals: DataFrame, delay_hours: Sequence[int] = DELAY_HOURS
) -> DataFrame:
    """Evaluate watermark delays against the materialized output of ``count_hourly_arrivals``.

    Returns one row per non-empty feed and delay. ``late_records`` counts records whose lateness
    exceeds the delay. ``peak_records`` is the maximum number of arrivals in a sliding window of
    that many clock hours, which approximates the peak number of IDs in streaming state.
    """
    if not delay_hours or min(delay_hours) < 1:
        raise ValueError(
            "there must be at least one delay, and each of at least one hour"
        )
    arrivals_by_delay = cross_join_settings(
        arrivals, [{"delay_hours": hours} for hours in sorted(set(delay_hours))]
    )
    insert_evict_sql = "stack(2, hour, 1, hour + delay_hours, -1) AS (at, way)"
    state_deltas = (
        arrivals_by_delay.selectExpr("*", insert_evict_sql)
        .groupBy(*_FEED_DELAY_KEYS, "at")
        .agg(
            *named_columns(
                held="sum(way * records)",
                arrived=total("records", "way = 1"),
                late=total("records", "way = 1 AND wait > delay_hours"),
            )
        )
    )
    aggregates = named_columns(
        records="sum(arrived)",
        late_records="sum(late)",
        late_share="sum(late) / sum(arrived)",
        peak_records="max(running_held)",
    )
    return (
        add_running_totals(state_deltas, ["at"], ["held"], _FEED_DELAY_KEYS)
        .groupBy(*_FEED_DELAY_KEYS)
        .agg(*aggregates)
    )


def compare_feed_delays(
    requests: DataFrame, updates: DataFrame, delay_hours: Sequence[int] = DELAY_HOURS
) -> DataFrame:
    """Run ``compare_delays`` on both feeds, dropping duplicates and rows with null timestamps."""
    feed_specs = [
        (requests, "requests", REQUEST_ORDER),
        (updates, "updates", UPDATE_ORDER),
    ]
    arrivals = materialize(
        union_tables(count_hourly_arrivals(*spec) for spec in feed_specs)
    )
    return compare_delays(arrivals, delay_hours)
