"""Wall-clock timestamp arithmetic and date/time parsing.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` via the session
time zone, which shifts times that fall in a DST gap. The expressions here avoid those functions.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    day,
    floor,
    hour,
    lit,
    minute,
    month,
    regexp_replace,
    replace,
    rint,
    timestamp_add,
    translate,
    unix_micros,
    weekday,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)
WEEKEND_DAYS = (5, 6)

_ISO_MINUTE = r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)"
_ISO_LOCAL = _ISO_MINUTE + r"(:?\d\d([.,]\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_GTFS_TIME = r"^ *\d{1,3}:\d\d:\d\d *\z"
_COMPACT_DATE = r"^(?!0000)\d{8}\z"


def local_now(timezone: str) -> datetime:
    """Return the current wall-clock time in ``timezone`` as a naive datetime."""
    return datetime.now(ZoneInfo(timezone)).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference in wall-clock seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a date or timestamp to wall-clock epoch seconds. A double preserves microseconds."""
    return seconds_between(
        timestamp_ntz_lit(EPOCH), timestamp.cast("timestamp_ntz")
    ).cast("double")


def delay_seconds(actual: Column, scheduled: Column) -> Column:
    """Return the delay in whole seconds, positive when late.

    Rounds half away from zero and returns null on overflow.
    """
    return F.round(seconds_between(scheduled, actual)).try_cast("int")


def epoch_minute(timestamp: Column) -> Column:
    """Return the number of whole minutes since the epoch."""
    return floor(epoch_seconds(timestamp) / 60)


def nearest_epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours since the epoch, rounded half to even."""
    return rint(epoch_seconds(timestamp) / 3600).cast("bigint")


def epoch_minute_to_timestamp(minutes: Column) -> Column:
    """Convert minutes since the epoch to a ``timestamp_ntz``."""
    return timestamp_add("MINUTE", minutes, timestamp_ntz_lit(EPOCH))


def epoch_hour_to_timestamp(hours: Column) -> Column:
    """Convert hours since the epoch to a ``timestamp_ntz``."""
    return timestamp_add("HOUR", hours, timestamp_ntz_lit(EPOCH))


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return the time dimension attributes, keyed by column name. Monday is weekday 0."""
    date_col = timestamp.cast("date")
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": day(date_col),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
        "weekday": weekday(date_col),
        "is_weekend": weekday(date_col).isin(*WEEKEND_DAYS),
        "date_iso": date_col,
    }


def compact_date(text: Column) -> Column:
    """Parse ``YYYYMMDD``, returning null for anything but a valid eight-digit date."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE), iso_date.try_cast("date"))


def is_gtfs_time(text: Column) -> Column:
    """Check whether a string matches the GTFS ``H:MM:SS`` format, where hours may exceed 23."""
    return text.rlike(_GTFS_TIME)


def gtfs_time_to_seconds(text: Column) -> Column:
    """Convert a GTFS time to seconds after midnight. The input must pass :func:`is_gtfs_time`."""
    digits = replace(text, lit(":")).try_cast("int")
    return floor(digits / 10_000) * 3600 + floor(digits / 100) % 100 * 60 + digits % 100


def add_seconds_to_date(date_col: Column, seconds: Column) -> Column:
    """Return the wall-clock time ``seconds`` after the start of the given date."""
    return timestamp_add("SECOND", seconds, date_col.cast("timestamp_ntz"))


def to_local_time(instant: Column, timezone: str) -> Column:
    """Convert an instant to wall-clock time in ``timezone``."""
    utc = timestamp_add("MICROSECOND", unix_micros(instant), timestamp_ntz_lit(EPOCH))
    return convert_timezone(lit("UTC"), lit(timezone), utc)


def to_instant(local_time: Column, timezone: str) -> Column:
    """Convert wall-clock time to an instant. DST gaps and overlaps use the earlier offset."""
    return concat(local_time.cast("string"), lit(f" {timezone}")).try_cast("timestamp")


def _parse_iso_timestamp(text: Column) -> tuple[Column, Column]:
    """Parse an ISO 8601 string into (wall-clock time, instant). At most one is non-null."""
    # Spark's cast needs all separators, seconds before an offset, and "." as the decimal separator.
    extended_iso = regexp_replace(text, f"{_ISO_MINUTE}:?", "$1-$2-$3T$4:$5:")
    normalised = replace(
        regexp_replace(extended_iso, r":(?!\d)", ":00"), lit(","), lit(".")
    )
    return (
        when(text.rlike(rf"{_ISO_LOCAL}\z"), normalised.try_cast("timestamp_ntz")),
        when(
            text.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"),
            normalised.try_cast("timestamp"),
        ),
    )


def parse_local_time(text: Column, timezone: str) -> Column:
    """Parse ISO 8601 to wall-clock time in ``timezone``. Values with no offset are not shifted."""
    local_time, instant = _parse_iso_timestamp(text)
    return coalesce(to_local_time(instant, timezone), local_time)


def parse_instant(text: Column, timezone: str) -> Column:
    """Parse ISO 8601 to an instant. Values with no offset are interpreted in ``timezone``."""
    local_time, instant = _parse_iso_timestamp(text)
    return coalesce(instant, to_instant(local_time, timezone))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a wall-clock time as an ISO 8601 string without an offset."""
    return translate(timestamp.cast("string"), " ", "T")
