"""Parsing of the text-typed fields of the raw files."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number, optionally signed: "51.5", "-0.125", ".5", "7".
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# An optionally signed integer: "3", "-1", "+2".
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A clock time written H:MM or HH:MM.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Trimmed text read as a decimal number; empty, ``NULL``, ``NaN`` or
    any other text gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Trimmed text read as an optionally signed integer, else null.
    ``2.0``, ``x``, ``NaN`` and the empty string all give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def year_text(c: Column | str) -> Column:
    """The text after the last ``/``, or the whole text when there is none:
    ``04/01/2005`` gives ``2005``, ``2005-01-04`` stays, ``04/`` gives ``''``."""
    return F.substring_index(_col(c), "/", -1)


def hour_of_time(c: Column | str) -> Column:
    """The hour of an ``H:MM`` or ``HH:MM`` time with hour 0-23 and minute
    0-59, else null."""
    t = _col(c)
    hour = F.regexp_extract(t, TIME_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(t, TIME_PATTERN, 2).try_cast("int")
    ok = t.rlike(TIME_PATTERN) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(ok, hour)


def mask_at_or_below(c: Column | str, threshold: int) -> Column:
    """Keep a value above the threshold, else 0; null and NaN become 0.
    Rows are never removed by this mask."""
    v = _col(c)
    return F.when(v.isNotNull() & ~F.isnan(v.cast("double")) & (v > threshold), v).otherwise(F.lit(0)).cast("int")
