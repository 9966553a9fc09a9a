"""Time bucketing, date and timestamp helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Sentinel timestamp for frames without an event time.
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# A Monday at midnight, so that weekly buckets start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)

_ISO_STANDARD_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_ISO_DATE_ONLY_PATTERN = r"^[\d-]+\z"
_ISO_LENIENT_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Normalize to the standard format: insert separators, zero-fill missing time fields, then default the zone to UTC.
_ISO_NORMALIZATION_RULES = (
    (_ISO_LENIENT_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
    (r"(?<=[T:])(?=[:.])", "00"),
    (r"\.\d+$", "$0Z"),
)


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert ``timestamp`` to UTC. Naive values are assumed to be UTC, and ``None`` means now."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return duration_micros(as_utc(timestamp) - EPOCH)


def from_micros(since_epoch: int | None) -> datetime | None:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return None if since_epoch is None else EPOCH + timedelta(microseconds=since_epoch)


def floor_timestamp(timestamp: datetime, width: timedelta) -> datetime:
    """Return the last bucket boundary at or before ``timestamp``."""
    return timestamp - (timestamp - BUCKET_ORIGIN) % width


def ceil_timestamp(timestamp: datetime, width: timedelta) -> datetime:
    """Return the first bucket boundary at or after ``timestamp``."""
    return timestamp + (BUCKET_ORIGIN - timestamp) % width


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal that is independent of the system time zone and calendar."""
    return F.timestamp_micros(F.lit(to_epoch_micros(timestamp)))


def time_bucket(width: timedelta, time: Column | str = "time") -> Column:
    """Return the start of the bucket of length ``width`` that contains ``time``."""
    if width <= timedelta(0):
        raise ValueError("A bucket's width must be positive.")
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros
        - F.pmod(epoch_micros - to_epoch_micros(BUCKET_ORIGIN), duration_micros(width))
    )


def utc_date(time: Column | str = "time") -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def hour_of_day(time: Column | str = "time") -> Column:
    """Return the hour of ``time`` in UTC, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(time) / HOUR.total_seconds()), 24).cast("int")


def in_lookback_window(
    lookback: timedelta, as_of: datetime | None, time: str = "time"
) -> Column:
    """Return whether ``time`` is strictly after ``as_of - lookback``. There is no upper bound."""
    return F.col(time) > as_utc(as_of) - lookback


def in_time_range(time: str, start: datetime | None, end: datetime | None) -> Column:
    """Return whether ``time`` is in the range ``[start, end)``. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(time) >= timestamp_literal(start)
    if end is not None:
        condition &= F.col(time) < timestamp_literal(end)
    return condition


def is_date_in(date_col: str, dates: Iterable[date]) -> Column:
    """Return whether ``date_col`` is in ``dates``. Unlike ``isin``, this supports years before 1000."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)


def arrived_within(
    allowed_lateness: timedelta, reference_time: Column | str = "time"
) -> Column:
    """Return whether a row's ``arrived_at`` is at most ``allowed_lateness`` after ``reference_time``."""
    return F.unix_micros("arrived_at") - F.unix_micros(
        reference_time
    ) <= duration_micros(allowed_lateness)


def has_event_time(time: str = "time") -> Column:
    """Return whether a reading has a real event time, i.e. one after the ``EPOCH`` sentinel."""
    return F.col(time) > EPOCH


def in_supported_year_range(time: Column | str) -> Column:
    """Return whether ``time`` falls within the years 1 to 9999."""
    return F.unix_micros(time).between(
        to_epoch_micros(datetime.min), to_epoch_micros(datetime.max)
    )


def parse_instant(text: Column, require_time: bool = False) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast is too lenient: it also accepts a bare year, or a time of day with the date defaulted to today.
    """
    is_parseable = text.rlike(_ISO_LENIENT_PATTERN)
    if require_time:
        is_parseable &= ~text.rlike(_ISO_DATE_ONLY_PATTERN)
    normalized = text
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return (
        F.when(text.rlike(_ISO_STANDARD_PATTERN), text)
        .when(is_parseable, normalized)
        .try_cast("timestamp")
    )
