"""Parsing and bucketing timestamps in UTC.

Buckets are computed from microseconds since the Unix epoch, because Spark's calendar functions
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewpulse.functions.means import integer_divide

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# A date, optionally followed by a time with optional fractional seconds and UTC offset.
_ISO_8601_PATTERN = (
    r"^\s*((?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?)?)\s*\z"
)
_DATE_LENGTH = len("2000-01-01")
_OFFSET_LENGTH = len("+00:00")


def event_time(raw: Column | str) -> Column:
    """Parse an ISO-8601 string into a timestamp, assuming UTC if it has no offset.

    Return null for any other format, or for an invalid date, time or offset. Spark's cast alone
    would also accept partial values such as just a year or a time of day.
    """
    text = F.regexp_extract(raw, _ISO_8601_PATTERN, 1)
    has_zone = text.endswith("Z") | F.substring(text, -_OFFSET_LENGTH, 1).isin("+", "-")
    suffix = (
        F.when(F.octet_length(text) == _DATE_LENGTH, "T00:00:00Z")
        .when(has_zone, "")
        .otherwise("Z")
    )
    return F.concat(text, suffix).try_cast("timestamp")


def period_start(instant: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the Unix epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def hour_bucket(instant: Column | str = "event_ts") -> Column:
    """Truncate a timestamp to its UTC hour."""
    return period_start(instant, HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = integer_divide(F.unix_seconds(period_start(instant, DAY)), DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def compact_utc(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddTHHmmss`` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(DAY))
    return F.format_string(
        "%sT%02d%02d%02d",
        F.date_format(utc_date(instant), "yyyyMMdd"),
        integer_divide(second_of_day, HOUR),
        integer_divide(second_of_day % HOUR, MINUTE),
        second_of_day % MINUTE,
    )
