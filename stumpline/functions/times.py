"""SQL expression builders for arithmetic on timezone-naive timestamps."""

from __future__ import annotations

MICROSECONDS_PER_SECOND = 1_000_000


def microseconds_between(start: str, end: str) -> str:
    """Build SQL for the microseconds from `start` to `end`. Unlike `timestampdiff`, it ignores the session time zone."""
    return (
        f"bigint(cast({end} - {start} AS decimal(20, 6)) * {MICROSECONDS_PER_SECOND})"
    )


def floor_to_seconds(microseconds: str) -> str:
    """Build SQL that converts microseconds to whole seconds, rounding towards negative infinity."""
    return f"({microseconds} - pmod({microseconds}, {MICROSECONDS_PER_SECOND})) div {MICROSECONDS_PER_SECOND}"
