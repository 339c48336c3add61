"""Clock times of a place, apart from the session's time zone.

A clock reading is the number of microseconds between 1970-01-01 00:00 and what
the clocks of the place show, as if they had never been moved.  Readings of the
same place can be subtracted and compared with dates and times written down
there.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from roadwatch.functions.values import TIME_PATTERN, hour_of_time

NEW_YORK = "America/New_York"
MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_reading(moment: Column | str, zone: str = NEW_YORK) -> Column:
    """What the clocks of ``zone`` show at a moment."""
    return F.unix_micros(F.from_utc_timestamp(_col(moment), zone))


def written_reading(date: Column | str, time: Column | str) -> Column:
    """A date with a time written ``H:MM`` or ``HH:MM``; null unless the time
    is one of the day."""
    minutes = hour_of_time(time) * 60 + F.regexp_extract(_col(time), TIME_PATTERN, 2).try_cast("int")
    return F.unix_date(_col(date)).cast("bigint") * DAY + minutes.cast("bigint") * MINUTE


def reading_date(reading: Column) -> Column:
    """The calendar date of a clock reading."""
    return F.date_from_unix_date(F.floor(reading / DAY).cast("int"))
