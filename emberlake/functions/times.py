"""UTC timestamp arithmetic.

``date_trunc``, ``to_date`` and interval addition depend on the session time zone. These functions use
epoch microseconds instead, so results are the same in any time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_UTC_SECOND = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_utc_second(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm:ssZ``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_UTC_SECOND), text.try_cast("timestamp"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    with_offset = F.when(
        text.rlike(rf"{_ISO_DATE_TIME}\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(rf"{_ISO_DATE_TIME}{_ISO_ZONE}\z"), text)
    return with_offset.try_cast("timestamp")


def micros_into_period(time: Column | str, seconds: int) -> Column:
    """Return the microseconds since the start of the epoch-aligned period containing ``time``."""
    return F.pmod(F.unix_micros(time), F.lit(seconds * MICROS_PER_SECOND))


def period_start(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned period, such as its UTC minute."""
    return F.timestamp_micros(F.unix_micros(time) - micros_into_period(time, seconds))


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing ``time``; negative before the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
