"""Time columns, written so that they do not depend on the session time zone.

All arithmetic goes through epoch seconds or microseconds of the instant.
New York wall-clock values come from ``from_utc_timestamp``, which shifts an
instant by the zone's offset at that instant (so a day at the change of
clock time has 23 or 25 hours).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CITY_ZONE = "America/New_York"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(ts, zone: str = CITY_ZONE) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall-clock time in ``zone``."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts, zone: str = CITY_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.date_from_unix_date(F.floor(local_seconds(ts, zone) / 86400).cast("int"))


def local_hour(ts, zone: str = CITY_ZONE) -> Column:
    """Hour of day (0-23) of an instant in ``zone``."""
    return F.floor(F.pmod(local_seconds(ts, zone), 86400) / 3600).cast("int")


def truncate(ts, seconds: int) -> Column:
    """The instant truncated to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def hour_start(ts) -> Column:
    """The instant truncated to the hour (whole-hour offsets make UTC and local hours coincide)."""
    return truncate(ts, 3600)


def epoch_bucket(ts, seconds: int) -> Column:
    """Integer index of the ``seconds``-long epoch bucket holding the instant."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def minutes_between(start, end) -> Column:
    """``end - start`` in minutes, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def _wall_midnight(d: Column) -> Column:
    # the instant whose UTC wall clock is midnight of date d
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def ny_date_bounds(day, zone: str = CITY_ZONE) -> tuple[Column, Column]:
    """Instants [start, end) of a calendar date in ``zone`` (a ``date`` literal or column)."""
    d = F.lit(day) if not isinstance(day, Column) else day
    start = F.to_utc_timestamp(_wall_midnight(d), zone)
    end = F.to_utc_timestamp(_wall_midnight(F.date_add(d, 1)), zone)
    return start, end


def local_day_of_week(ts, zone: str = CITY_ZONE) -> Column:
    """Day of week (1 = Sunday ... 7 = Saturday) of an instant in ``zone``."""
    return F.dayofweek(local_date(ts, zone))
