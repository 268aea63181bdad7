"""Temporal joins on a key and a timestamp: as-of joins and trailing-window aggregations.

None of them generates row pairs. Both sides are unioned into one sequence per key and scanned once,
so the cost stays proportional to the input size even when both sides are skewed on the same key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stayscope.functions.times import epoch_microseconds, microseconds
from stayscope.operators.sequences import RunningAggregate, over_sequences
from stayscope.storage import materialize

# Names of a table's timestamp column and of the unique id column that breaks timestamp ties.
Timing = tuple[str, str]

DIRECTIONS = ("backward", "forward", "nearest")


def _fill_from_versions(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_timing: Timing,
    version_timing: Timing,
    output_col: str,
    forward: bool,
    same_instant: bool,
) -> DataFrame:
    """Add the last version preceding each row in scan order; ``forward`` scans in reverse time."""

    def prepare_side(
        side: DataFrame, timing: Timing, payload_col: str, is_left: bool
    ) -> DataFrame:
        time_sql = f"`{timing[0]}`"
        if forward:
            time_sql = f"struct({time_sql} IS NULL AS timeless, -{epoch_microseconds(time_sql)} AS reversed)"
        return side.selectExpr(
            f"`{key}` AS _owner",
            f"{time_sql} AS _time",
            f"{is_left == same_instant} AS _after",
            f"`{timing[1]}` AS _id",
            f"struct(*) AS {payload_col}",
        )

    version_rows = prepare_side(
        versions.dropna(subset=[key]), version_timing, "_version", is_left=False
    )
    combined = version_rows.unionByName(
        prepare_side(df, row_timing, "_row", is_left=True), allowMissingColumns=True
    )
    filled = over_sequences(
        combined,
        ["_owner"],
        ["_time", "_after", "_id"],
        _passed=RunningAggregate("last", "_version"),
    )
    return filled.filter(col("_after") == same_instant).selectExpr(
        "_row.*", f"_passed AS {output_col}"
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_timing: Timing,
    version_timing: Timing,
    output_col: str,
    direction: str = "backward",
    tolerance: timedelta | None = None,
    same_instant: bool = True,
) -> DataFrame:
    """Add the version with the same key that is closest in time as the struct ``output_col``.

    'backward' matches the latest version at or before the row's timestamp, 'forward' the earliest
    at or after it, and 'nearest' the closer of the two, preferring the earlier on a tie. Exact
    timestamp matches require ``same_instant``, and matches beyond ``tolerance`` are discarded.

    Among versions with the same timestamp, the highest id is chosen. Null timestamps sort first and
    are never within a tolerance. The struct is null for unmatched rows and replaces any existing
    column of the same name. Null keys never match.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"{direction} is not one of {', '.join(DIRECTIONS)}")
    if tolerance is not None and tolerance < timedelta(0):
        raise ValueError("the tolerance cannot be negative")

    def time_diff_sql(version_sql: str) -> str:
        timestamps = f"`{row_timing[0]}`", f"{version_sql}.`{version_timing[0]}`"
        return f"abs({' - '.join(map(epoch_microseconds, timestamps))})"

    matched = _fill_from_versions(
        df,
        versions,
        key,
        row_timing,
        version_timing,
        "_match",
        direction == "forward",
        same_instant,
    )
    match_sql = "_match"
    if direction == "nearest":
        backward_matches = materialize(matched)
        matched = _fill_from_versions(
            backward_matches,
            versions,
            key,
            row_timing,
            version_timing,
            "_next",
            True,
            same_instant,
        )
        next_is_closer = f"coalesce({time_diff_sql('_next')} < {time_diff_sql('_match')}, _next IS NOT NULL)"
        has_null_time_match = f"`{row_timing[0]}` IS NULL AND _match IS NOT NULL"
        match_sql = (
            f"if({next_is_closer} AND NOT ({has_null_time_match}), _next, _match)"
        )
    if tolerance is not None:
        match_sql = f"if({time_diff_sql(match_sql)} <= {microseconds(tolerance)}, {match_sql}, NULL)"
    return matched.withColumn(output_col, expr(match_sql)).drop("_match", "_next")


def as_known_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_timing: Timing,
    version_timing: Timing,
    received_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest version effective and received by the row's time as the struct ``output_col``.

    This reproduces a live lookup, whereas ``as_of_join`` also sees late-arriving data. A version
    that arrives (per ``received_col``) after a newer one never matches. Nulls in either timestamp
    sort first. Ties, null keys and unmatched rows are handled as in ``as_of_join``.
    """
    version_rows = versions.dropna(subset=[key]).selectExpr(
        f"`{key}` AS _owner",
        f"greatest(`{version_timing[0]}`, `{received_col}`) AS _time",
        "false AS _asks",
        f"`{version_timing[1]}` AS _id",
        f"struct(`{version_timing[0]}` AS time, `{version_timing[1]}` AS id, struct(*) AS version) AS _ranked",
    )
    left_rows = df.selectExpr(
        f"`{key}` AS _owner",
        f"`{row_timing[0]}` AS _time",
        "true AS _asks",
        f"`{row_timing[1]}` AS _id",
        "struct(*) AS _row",
    )
    combined = version_rows.unionByName(left_rows, allowMissingColumns=True)
    filled = over_sequences(
        combined,
        ["_owner"],
        ["_time", "_asks", "_id"],
        _newest=RunningAggregate("max", "_ranked"),
    )
    matched = filled.filter("_asks").select("_row.*", "_newest")
    return matched.withColumn(output_col, col("_newest.version")).drop("_newest")


def trailing_window_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_timing: Timing,
    event_timing: Timing,
    period: timedelta,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add sum, min and max aggregates over the events in each row's trailing ``period``.

    The window includes its start and excludes the row's timestamp. Aggregates over an empty window
    are null. Null keys and timestamps never match.

    Time is split into bins of length ``period``, so each window is a prefix of the row's bin plus a
    suffix of the previous bin. That suffix is also a prefix when scanned in reverse. Each row and
    event is therefore assigned to two bins, and a running aggregate computes each partial result.
    """
    period_micros = microseconds(period)
    if period_micros <= 0:
        raise ValueError("the period must have a positive length")
    if any(aggregate.function == "last" for aggregate in aggregates.values()):
        raise ValueError("a trailing join has sums, minima and maxima only")

    def assign_bins(
        side: DataFrame, timing: Timing, is_event: int, *payload_exprs: str
    ) -> DataFrame:
        time_sql = epoch_microseconds(f"`{timing[0]}`")
        offset = f"pmod({time_sql}, {period_micros})"
        bin_index = f"({time_sql} - {offset}) DIV {period_micros}"
        forward_entry = f"struct({bin_index}, false, {offset})"
        backward_entry = (
            f"struct({bin_index} + {is_event}, true, -{offset} - {is_event})"
        )
        return side.selectExpr(
            f"`{key}` AS _owner",
            f"inline(array({forward_entry}, {backward_entry})) AS (_bin, _backwards, _offset)",
            f"{is_event} AS _is_event",
            f"`{timing[1]}` AS _id",
            *payload_exprs,
        )

    value_exprs = (
        f"{aggregate.value} AS `{name}`" for name, aggregate in aggregates.items()
    )
    binned_events = assign_bins(
        events.dropna(subset=[key, event_timing[0]]), event_timing, 1, *value_exprs
    )
    combined = binned_events.unionByName(
        assign_bins(df, row_timing, 0, "struct(*) AS _row"), allowMissingColumns=True
    )
    running_aggs = {
        name: RunningAggregate(agg.function, f"`{name}`")
        for name, agg in aggregates.items()
    }
    partials = over_sequences(
        combined,
        ["_owner", "_bin", "_backwards"],
        ["_offset", "_is_event", "_id"],
        **running_aggs,
    )
    final_aggs = (agg.fold(col(name)).alias(name) for name, agg in running_aggs.items())
    return (
        partials.filter("_is_event = 0")
        .groupBy("_row")
        .agg(*final_aggs)
        .select("_row.*", *running_aggs)
    )
