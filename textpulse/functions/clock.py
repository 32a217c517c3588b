"""Helpers for UTC minutes and hours, represented as integer offsets from the Unix epoch.

Windows are computed on these integers, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DELAY_SECONDS = 600
MINUTES_PER_DAY = 1440


def minute_end(instant: Column) -> Column:
    """Return the exclusive end of the one-minute window containing the timestamp, as an epoch minute."""
    return F.floor(F.unix_seconds(instant) / 60) + 1


def hour_start(instant: Column) -> Column:
    """Return the epoch hour containing the timestamp."""
    return F.floor(F.unix_seconds(instant) / 3600)


def minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert an epoch minute to a timestamp."""
    return F.timestamp_seconds(epoch_minute.cast("long") * 60)


def hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert an epoch hour to the timestamp at the start of that hour."""
    return minute_to_timestamp(epoch_hour * 60)


def delay_seconds(posted_at: Column, received_at: Column) -> Column:
    """Return the seconds from event time to arrival time; negative if the sender's clock is ahead."""
    return (F.unix_micros(received_at) - F.unix_micros(posted_at)) / 1_000_000


def invalid_timestamp_reason(
    posted_at: Column, received_at: Column, tolerance: int = MAX_DELAY_SECONDS
) -> Column:
    """Return why ``posted_at`` is invalid ('undated', 'late' or 'early'), or null if it is valid."""
    delay = delay_seconds(posted_at, received_at)
    return (
        F.when(posted_at.isNull(), "undated")
        .when(delay > tolerance, "late")
        .when(delay < -tolerance, "early")
    )


def format_utc_minute(instant: Column) -> Column:
    """Format the timestamp in UTC as ``yyyy-MM-dd HH:mm``."""
    return F.substring(_to_utc_minute_ntz(instant).cast("string"), 1, 16)


def log_time(instant: Column) -> Column:
    """Format the timestamp in UTC as ``MM-dd HH:mm``, the format used in prediction logs."""
    return F.substring(format_utc_minute(instant), 6, 11)


def log_year(instant: Column) -> Column:
    """Return the UTC year, which :func:`log_time` omits."""
    return F.year(_to_utc_minute_ntz(instant))


def parse_log_minute(year: Column, logged_time: Column) -> Column:
    """Parse :func:`log_year` and :func:`log_time` values into a :func:`minute_end`; null if they are malformed."""
    timestamp_ntz = F.concat(year.cast("string"), F.lit("-"), logged_time).try_cast(
        "timestamp_ntz"
    )
    return F.timestamp_diff("MINUTE", _epoch(), timestamp_ntz) + 1


def _to_utc_minute_ntz(instant: Column) -> Column:
    return F.timestamp_add("MINUTE", minute_end(instant) - 1, _epoch())


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
