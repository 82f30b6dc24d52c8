"""Time arithmetic on UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

# Group 1 captures the local date and time, and group 2 the UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round the integer `value` down to a multiple of `width`."""
    return value - F.pmod(value, F.lit(width))


def slot_start(ts: Column | str, width_us: int) -> Column:
    """Return the start of the epoch-aligned time bucket that contains `ts`."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(ts), width_us))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def format_iso(ts: Column) -> Column:
    """Format `ts` as ISO 8601 with a +00:00 offset and six fractional digits, omitted if zero."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.replace(text, F.lit(".000000"))


def parse_iso(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp")
    # Apply the offset manually because a cast rejects offsets beyond 18 hours.
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    offset = hours * HOUR_US + minutes * MINUTE_US
    return add_micros(
        local_ts, F.when(sign == "+", -offset).when(sign == "-", offset).otherwise(0)
    )
