"""Event-time parsing and rendering.

Calendar arithmetic here works on microseconds since the epoch, so results are in UTC
whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire format's event-time pattern: date, 'T', time, 1 to 3 fraction digits, then
# 'Z', +hh or +hhmm. The regular expression states the same shape exactly, so that the
# parser never accepts more lenient forms (blanks, more digits, offsets with a colon).
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}(Z|[+-][0-9]{2}([0-9]{2})?)$"

_US_PER_SECOND = 1_000_000
_US_PER_HOUR = 3_600 * _US_PER_SECOND
_US_PER_DAY = 24 * _US_PER_HOUR


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text into a timestamp; NULL when it does not match the pattern."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


# Other ways to write an event time: a blank for the 'T', no fraction or up to 9 digits, an offset with a colon.
WRITTEN_TIME_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"


def parse_written_time(text: Column | str) -> Column:
    """Parse event-time text in the wire format or one of its variants; digits after the sixth are cut off."""
    text = F.col(text) if isinstance(text, str) else text
    day, time, fraction, offset = (F.regexp_extract(text, WRITTEN_TIME_SHAPE, i) for i in (1, 2, 3, 4))
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    offset = F.when(offset == "Z", "+0000").otherwise(F.rpad(F.replace(offset, F.lit(":"), F.lit("")), 5, "0"))
    usual = F.concat(day, F.lit("T"), time, F.lit("."), micros, offset)
    return F.when(text.rlike(WRITTEN_TIME_SHAPE), F.try_to_timestamp(usual, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxx")))


def _micros(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    us = _micros(ts)
    return F.floor(F.pmod(us, F.lit(_US_PER_DAY)) / _US_PER_HOUR).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = _micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(_US_PER_DAY))) / _US_PER_DAY).cast("int"))


def format_event_time(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, cutting sub-millisecond digits."""
    us = _micros(ts)
    in_day = F.pmod(us, F.lit(_US_PER_DAY))
    day = F.date_from_unix_date(((us - in_day) / _US_PER_DAY).cast("int"))
    hours = F.floor(in_day / _US_PER_HOUR)
    minutes = F.floor(F.pmod(in_day, F.lit(_US_PER_HOUR)) / (60 * _US_PER_SECOND))
    seconds = F.floor(F.pmod(in_day, F.lit(60 * _US_PER_SECOND)) / _US_PER_SECOND)
    millis = F.floor(F.pmod(in_day, F.lit(_US_PER_SECOND)) / 1000)
    return F.when(
        us.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%03dZ",
            F.date_format(day, "yyyy-MM-dd"),
            hours.cast("int"),
            minutes.cast("int"),
            seconds.cast("int"),
            millis.cast("int"),
        ),
    )
