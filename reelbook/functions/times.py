"""Parsing and formatting of the feeds' date-time texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the L3 feed's instants: 1 to 6 fraction digits and a zone name.
UTC_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS z"


def _seconds_text(text: Column) -> Column:
    return F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))


def is_datetime_text(text: Column, pattern: str) -> Column:
    """Text matches ``pattern`` and its first 19 characters are a real date-time."""
    parsed = F.try_to_timestamp(_seconds_text(text), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(text.rlike(pattern) & parsed.isNotNull(), F.lit(False))


def datetime_text_seconds(text: Column) -> Column:
    """Zoneless value of a ``YYYY-MM-DD[ T]HH:MM:SS[.f]`` text, fraction dropped (not rounded)."""
    return F.to_timestamp_ntz(_seconds_text(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def parse_utc_text(text: Column) -> Column:
    """Instant of ``YYYY-MM-DD HH:MM:SS.f UTC``; ``.00051`` is 510 microseconds."""
    return F.to_timestamp(text, UTC_TIME_FORMAT)


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff UTC`` whatever the session time zone."""
    wall = F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" UTC"))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Slice number of a zoneless timestamp for slices of ``seconds`` seconds.

    Built from the calendar parts so it is monotone whatever the session zone.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    secs = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor(secs / F.lit(seconds)).cast("long")
