"""UTC time arithmetic on epoch offsets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_MILLISECONDS = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"
ISO_SECONDS_OR_MILLISECONDS = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})?Z"


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the epoch."""
    epoch = unix_seconds(time)
    return timestamp_seconds(epoch - pmod(epoch, lit(seconds)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return (pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return ((unix_seconds(end) - unix_seconds(start)) / MINUTE).cast("bigint")


def parse_instant(text: Column, pattern: str = ISO_MILLISECONDS) -> Column:
    """Parse text like ``2026-06-15T05:00:00.107Z``; null if invalid or not matching ``pattern``."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def format_instant(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2026-06-15T05:00:00.107Z``."""
    # date_format applies the session time zone even to timestamp_ntz values; a cast does not.
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    seconds = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    millis = lpad(pmod(unix_millis(time), lit(1000)).cast("string"), 3, "0")
    return concat(replace(seconds, lit(" "), lit("T")), lit("."), millis, lit("Z"))
