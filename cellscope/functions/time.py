"""Wall-clock time helpers.

Event times are zone-less (TIMESTAMP_NTZ). Hour buckets are built from
the calendar date and the hour of day, so no session time zone can shift
them, not even inside a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

# Text event times accepted by the loaders: date, then a space or 'T',
# then hh:mm:ss with an optional fraction of a second.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

DAY_HOURS = (7, 19)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_bucket(col: Column | str) -> Column:
    """Start of the clock hour of a zone-less timestamp, as TIMESTAMP_NTZ."""
    col = _col(col)
    return F.timestamp_add("HOUR", F.hour(col), F.to_date(col).cast("timestamp_ntz"))


def parse_event_time(col: Column | str, dtype: DataType) -> Column:
    """Event time as TIMESTAMP_NTZ.

    Text must match :data:`EVENT_TIME_PATTERN`; anything else (another
    layout, empty text, an impossible date) gives NULL rather than an
    error, so one bad row never fails a load.
    """
    col = _col(col)
    if isinstance(dtype, TimestampNTZType):
        return col
    if isinstance(dtype, StringType):
        return F.when(col.rlike(EVENT_TIME_PATTERN), col.try_cast("timestamp_ntz"))
    return col.try_cast("timestamp_ntz")


def day_period(col: Column | str, day_hours: tuple[int, int] = DAY_HOURS) -> Column:
    """'day' when the hour of day lies in ``day_hours`` (inclusive), else 'night'; NULL without a time."""
    hour = F.hour(_col(col))
    return F.when(hour.between(day_hours[0], day_hours[1]), F.lit("day")).when(hour.isNotNull(), F.lit("night"))


def timestamp_text(col: Column | str) -> Column:
    """A timestamp written yyyy-MM-dd HH:mm:ss, with the fraction only when non-zero."""
    col = _col(col)
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None)).when(micros == "000000", whole) \
        .otherwise(F.concat(whole, F.lit("."), micros))


def wall_clock_instant(col: Column | str) -> Column:
    """A zone-less time read as if it were UTC, as a TIMESTAMP instant.

    Watermarks and event-time windows need instants; reading the wall
    clock as UTC keeps every hour window equal to a wall-clock hour, in
    any session time zone.
    """
    col = _col(col)
    seconds = F.unix_date(F.to_date(col)).cast("long") * 86400 + F.hour(col) * 3600 + F.minute(col) * 60 \
        + F.second(col)
    return F.timestamp_micros(seconds * 1000000 + F.date_format(col, "SSSSSS").cast("long"))
