"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_timestamp,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Spark's watermark starts at the Unix epoch, so earlier rows count as late. This offset shifts all dates past it.
WATERMARK_OFFSET_MICROS = 2000 * 365 * SECONDS_PER_DAY * 10**6

# Timestamp format used by point-of-sale (POS) systems.
POS_TIMESTAMP_PATTERN = "M/d/yyyy H:mm"


def _pattern_to_regex(pattern: str) -> str:
    """Convert a numeric datetime pattern to a strict regex. Spark's parser alone also accepts signs and `001`."""

    def field_to_regex(match: re.Match) -> str:
        return {1: "[0-9]{1,2}", 4: "(?!0000)[0-9]{4}"}.get(
            len(match[0]), f"[0-9]{{{len(match[0])}}}"
        )

    return r"\A" + re.sub(r"([A-Za-z])\1*", field_to_regex, re.escape(pattern)) + r"\z"


def parse_event_time(
    date_text: Column, time_text: Column, pattern: str = POS_TIMESTAMP_PATTERN
) -> Column:
    """Parse date and time strings into a timestamp. Return null if either is missing, invalid or malformed."""
    text = concat(date_text, lit(" "), time_text)
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
    return when(text.rlike(_pattern_to_regex(pattern)), timestamp)


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit `yyyyMMdd` date. Return null for any other input."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_pattern_to_regex("yyyyMMdd")), iso_date.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_start_of_day(date: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def start_of_week(date: Column) -> Column:
    """Return the Thursday on or before a date. Weeks are aligned to 1970-01-01, like seven-day tumbling windows."""
    return date_sub(date, pmod(unix_date(date), 7))


def batch_time() -> Column:
    """Return the current micro-batch's processing time. It is checkpointed, so it is unchanged on replay."""
    return current_timestamp()


def shift_timestamp(timestamp: Column | str, offset_micros: Column | int) -> Column:
    """Shift a timestamp by an exact number of microseconds. Adding an interval would use the session's calendar."""
    return timestamp_micros(unix_micros(timestamp) + offset_micros)
