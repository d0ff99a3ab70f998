"""Wall-clock start and end of an airing, and the Friday-the-13th test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Friday in Spark's dayofweek numbering (Sunday = 1).
FRIDAY = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def airing_start(air_date: Column | str, air_time: Column | str) -> Column:
    """Start of an airing from ``yyyyMMdd`` and ``HHmmss`` text, as a timestamp without time zone.

    Only an 8-digit date and a 6-digit time with hour below 24 and minute and second below 60 that form a real
    calendar date give a start; anything else (unpadded or punctuated times, impossible dates) gives NULL.
    Building the value from its parts keeps it a wall-clock time: no daylight-saving shift can apply.
    """
    d, t = _col(air_date), _col(air_time)
    hour = F.substring(t, 1, 2).try_cast("int")
    minute = F.substring(t, 3, 2).try_cast("int")
    second = F.substring(t, 5, 2).try_cast("int")
    readable = (
        d.rlike(r"^[0-9]{8}\z") & t.rlike(r"^[0-9]{6}\z") & (hour < 24) & (minute < 60) & (second < 60)
    )
    start = F.try_make_timestamp_ntz(
        years=F.substring(d, 1, 4).try_cast("int"),
        months=F.substring(d, 5, 2).try_cast("int"),
        days=F.substring(d, 7, 2).try_cast("int"),
        hours=hour,
        mins=minute,
        secs=second,
    )
    return F.when(readable, start)


def airing_end(start: Column | str, duration_minutes: Column | str) -> Column:
    """Start plus the whole minutes of the duration; the fraction is dropped (29.9 adds 29 minutes)."""
    minutes = _col(duration_minutes).try_cast("int")
    return F.timestamp_add("MINUTE", minutes, _col(start))


def is_friday_13th(ts: Column | str) -> Column:
    c = _col(ts)
    return (F.dayofmonth(c) == 13) & (F.dayofweek(c) == FRIDAY)


def touches_friday_13th(start: Column | str, end: Column | str) -> Column:
    """Starts on a Friday the 13th, or starts on another day and ends on one (ending at 00:00 counts)."""
    s, e = _col(start), _col(end)
    return F.coalesce(is_friday_13th(s) | ((F.dayofmonth(s) != 13) & is_friday_13th(e)), F.lit(False))


def event_instant(event_date: Column | str, event_time: Column | str) -> Column:
    """Wall-clock time of a viewing event from the numbers ``yyyyMMdd`` and ``HHmmss`` (no leading zeros).

    Numbers that give no real date and time of day are NULL.
    """
    d, t = _col(event_date), _col(event_time)
    part = lambda c, unit: F.floor(c / unit).cast("int") % 100
    readable = (d >= 10_000_000) & (t >= 0) & (t < 240_000) & (part(t, 100) < 60) & (part(t, 1) < 60)
    instant = F.try_make_timestamp_ntz(
        years=F.floor(d / 10_000).cast("int"),
        months=part(d, 100),
        days=part(d, 1),
        hours=part(t, 10_000),
        mins=part(t, 100),
        secs=part(t, 1),
    )
    return F.when(readable, instant)
