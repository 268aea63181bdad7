"""SQL helpers for feed timestamps, which are TIMESTAMP_NTZ in UTC in any session time zone."""

from datetime import datetime, timedelta

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as a SQL interval expression."""
    return f"({_MICROSECOND} * {microseconds(duration)}L)"


def timestamp_literal(dt: datetime | None) -> str:
    """Format a naive UTC datetime as a TIMESTAMP_NTZ literal."""
    return (
        f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'" if dt else "CAST(NULL AS timestamp_ntz)"
    )


def epoch_microseconds(time: str) -> str:
    return f"(({time} - {_EPOCH}) DIV {_MICROSECOND})"


def days_between(start: str, end: str) -> str:
    """Return SQL for the fractional number of 24-hour days from ``start`` to ``end``."""
    return (
        f"((({end} - {start}) DIV {_MICROSECOND}) / {microseconds(timedelta(days=1))})"
    )


def to_zoned_timestamp(time: str) -> str:
    """Convert a feed timestamp to TIMESTAMP_LTZ, the only type that watermarks accept."""
    return f"timestamp_micros({epoch_microseconds(time)})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a TIMESTAMP_LTZ value."""
    return f"date({_EPOCH} + {_MICROSECOND} * unix_micros({timestamp}))"


def month_of(time: str) -> str:
    """Truncate a timestamp to the first day of its calendar month."""
    return f"trunc(date({time}), 'MONTH')"
