"""Timestamps written as text, turned into wall-clock time without depending on the session zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter stamps: yyyy-MM-ddTHH:mm[:ss] directly followed by Z or an offset +HH:mm / -HH:mm of at most 18 hours.
METER_STAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)\z"

# Price stamps: yyyy-MM-dd HH:mm:ss with no zone.
PRICE_STAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

# Text that ends in a zone designator: Z or an offset +HH:mm anywhere, or, after a
# date-time, a short offset (+HH, +HHmm) or a zone name.
ZONED_STAMP = (
    r"(Z|[+-]\d{2}:\d{2})$|"
    r"(?i)^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*"
    r"(z|[+-]\d{2}(:?\d{2})?|utc|gmt|[a-z]+/[a-z_]+)$"
)

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _int(text: Column, pos: int | Column, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _stamp(text: Column, sec: Column) -> Column:
    """TIMESTAMP_NTZ from the fixed positions of yyyy-MM-dd?HH:mm and the given seconds."""
    return F.try_make_timestamp_ntz(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2), sec)


def price_wall_clock(text: Column) -> Column:
    """TIMESTAMP_NTZ from text that is exactly yyyy-MM-dd HH:mm:ss and a real time, else NULL.

    One pattern check validates the layout; the fields are then read by position.
    """
    sec = _int(text, 18, 2)
    return F.when(text.rlike(PRICE_STAMP) & (sec < 60), _stamp(text, sec))


def meter_instant(ts_text: Column) -> Column:
    """Instant written with an offset (TIMESTAMP), whatever the session time zone; NULL when malformed.

    One pattern check settles the layout, yyyy-MM-ddTHH:mm[:ss] followed by Z or +-HH:mm; Spark's own cast, which
    wants the seconds, then reads the fields and refuses what is no real time.
    """
    has_sec = F.substring(ts_text, 17, 1) == F.lit(":")
    full = F.when(has_sec, ts_text).otherwise(
        F.concat(F.substring(ts_text, 1, 16), F.lit(":00"), F.substring(ts_text, 17, 6)))
    return F.when(ts_text.rlike(METER_STAMP), full.try_cast("timestamp"))


def meter_wall_clock(ts_text: Column, zone: str) -> Column:
    """Instant written with an offset, expressed as wall-clock time of `zone` (TIMESTAMP_NTZ); NULL when malformed."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.lit(timedelta(seconds=1)) * F.unix_seconds(F.from_utc_timestamp(meter_instant(ts_text), zone))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(F.to_date(ts), "month")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def iso_date(text: Column) -> Column:
    """DATE from text that is exactly yyyy-MM-dd and a real calendar day, else NULL."""
    day = F.try_make_timestamp_ntz(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(ISO_DATE), day.cast("date"))


def hour_exists(ts: Column, zone: str) -> Column:
    """True when a wall-clock hour occurs in `zone` (false inside the spring clock change)."""
    there_and_back = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.convert_timezone(F.lit(zone), F.lit("UTC"), ts))
    return there_and_back == ts


def hours_in_month(month: Column, zone: str) -> Column:
    """Distinct wall-clock hours of a calendar month in `zone`; a repeated autumn hour counts once."""
    start = month.cast("timestamp_ntz")
    end = F.add_months(month, 1).cast("timestamp_ntz")
    elapsed = F.timestamp_diff(
        "HOUR",
        F.convert_timezone(F.lit(zone), F.lit("UTC"), start),
        F.convert_timezone(F.lit(zone), F.lit("UTC"), end),
    )
    calendar = F.datediff(F.add_months(month, 1), month) * 24
    return F.least(calendar, elapsed).cast("bigint")


def as_instant(now) -> Column:
    """An instant given as a Column, an ISO text with offset, or an aware datetime."""
    if isinstance(now, Column):
        return now
    if isinstance(now, datetime):
        if now.tzinfo is None:
            raise ValueError("now must carry a time zone")
        now = now.isoformat()
    return F.to_timestamp(F.lit(str(now)))
