"""Sessionize each customer's scored requests by inactivity gap.

A session summary holds the first and last request, request count and minimum score. Summaries are
mergeable, so single requests, partial sessions and stored sessions share the same logic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stayscope.functions.sql import named_columns
from stayscope.functions.times import epoch_microseconds, interval, microseconds

SESSION_GAP = timedelta(minutes=30)

_REQUEST_STRUCT = (
    "struct<submitted_at: timestamp_ntz, request_id: bigint, probability: double>"
)
SUMMARY_SCHEMA = (
    f"customer_id string, opening {_REQUEST_STRUCT}, closing {_REQUEST_STRUCT}, "
    "requests bigint, min_probability double"
)
_MERGE_AGGREGATES = {
    "opening": "min(opening)",
    "closing": "max(closing)",
    "requests": "sum(requests)",
    "min_probability": "min(min_probability)",
}


def to_single_request_sessions(scored_requests: DataFrame) -> DataFrame:
    """Convert already deduplicated scored requests to one session each, dropping null customer ids."""
    return scored_requests.filter("customer_id IS NOT NULL").select(
        "customer_id",
        *named_columns(
            opening="struct(submitted_at, request_id, probability)",
            closing="struct(submitted_at, request_id, probability)",
            requests="1L",
            min_probability="probability",
        ),
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each customer's session summaries that overlap or are at most ``gap`` apart.

    Summaries that start in the same ``gap``-sized time bucket belong to one session and are merged
    before the shuffle. A customer's window thus holds at most one row per bucket, even under skew.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap between sessions must be positive")
    start_micros = epoch_microseconds("opening.submitted_at")
    time_bucket = named_columns(
        slot=f"{start_micros} - pmod({start_micros}, {microseconds(gap)})"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    is_same_session = f"opening.submitted_at <= busy_until + {interval(gap)}"
    return (
        partial_sessions.groupBy("customer_id", *time_bucket)
        .agg(*named_columns(**_MERGE_AGGREGATES))
        .withColumn("busy_until", F.max("closing.submitted_at").over(preceding_window))
        .withColumn(
            "session", F.sum(expr(f"if({is_same_session}, 0, 1)")).over(customer_window)
        )
        .groupBy("customer_id", "session")
        .agg(*named_columns(**_MERGE_AGGREGATES))
        .drop("session")
    )


def find_affected_sessions(
    sessions: DataFrame, new_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the ``sessions`` within ``gap`` of the time range of their customer's ``new_sessions``."""
    time_ranges = new_sessions.groupBy(*named_columns(owner="customer_id")).agg(
        *named_columns(
            earliest=f"min(opening.submitted_at) - {interval(gap)}",
            latest=f"max(closing.submitted_at) + {interval(gap)}",
        )
    )
    overlaps_range = (
        "closing.submitted_at >= earliest AND opening.submitted_at <= latest"
    )
    return sessions.join(
        time_ranges, expr(f"customer_id = owner AND {overlaps_range}"), "left_semi"
    )


def describe_sessions(sessions: DataFrame) -> DataFrame:
    """Flatten sessions to start and end times, request count, and first, last and minimum probability."""
    return sessions.selectExpr(
        "customer_id",
        "opening.submitted_at AS session_start",
        "closing.submitted_at AS session_end",
        "requests",
        "opening.probability AS first_probability",
        "closing.probability AS last_probability",
        "min_probability",
    )
