"""Time helpers.  All times are TIMESTAMP_NTZ wall-clock values in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an hourly time string from the forecast API: minute precision, no zone.
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"

# Batch label format for landing folders (UTC run time).
BATCH_LABEL_FORMAT = "%Y%m%dT%H%M%S"


def parse_hour(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM`` to TIMESTAMP_NTZ; anything else (bare dates,
    impossible months or hours, empty text) gives NULL.  The cast goes straight to
    NTZ, so no session time zone or daylight-saving gap is involved."""
    return F.when(text.rlike(HOUR_PATTERN), text.try_cast("timestamp_ntz"))


def utc_now() -> dt.datetime:
    """Current UTC time as a naive datetime (what a TIMESTAMP_NTZ literal holds)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def batch_label(run_ts: dt.datetime) -> str:
    return run_ts.strftime(BATCH_LABEL_FORMAT)


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    # Cast from text, so the value never passes through a local time zone.
    return F.lit(value).cast("timestamp_ntz")


def utc_clock() -> Column:
    """The query's current time as a UTC wall-clock TIMESTAMP_NTZ.  In a
    streaming query it is fixed per micro-batch."""
    return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))


def _micros_of_day(t: Column) -> Column:
    return (
        F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (TIMESTAMP_NTZ), negative when ``end`` is
    earlier.  Built from calendar days and time-of-day fields, so no session time zone,
    and no daylight-saving shift, enters the result."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86_400_000_000 + (_micros_of_day(end) - _micros_of_day(start))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (TIMESTAMP_NTZ) as a double; see ``micros_between``."""
    return micros_between(start, end).cast("double") / F.lit(3.6e9)
