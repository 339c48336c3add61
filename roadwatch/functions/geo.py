"""Grid cells, geo-literal parsing and great-circle geometry."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8


@dataclass(frozen=True)
class Box:
    """An open latitude/longitude box: every bound is strict."""
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The area the post classifier reports on: New York City.
NYC_BOX = Box(lat_min=40.4774, lat_max=40.9176, lon_min=-74.2589, lon_max=-73.7004)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_cell(c: Column | str, decimals: int = 2) -> Column:
    """The coordinate rounded to ``decimals`` places, scaled to an integer.

    Rounding follows the exact binary value of the double, as Python's
    ``round`` does (51.535 -> 5153, 51.525 -> 5152), which Spark's ``round``
    and ``bround`` do not: they round the shortest decimal text.
    ``format_number`` rounds the exact value half-even, so the digits of its
    text are the cell.  ``-0.00`` and ``0.00`` both give cell 0.
    """
    text = F.format_number(_col(c), decimals)
    digits = F.replace(F.replace(text, F.lit(","), F.lit("")), F.lit("."), F.lit(""))
    return digits.try_cast("bigint")


def parse_geo(c: Column | str) -> Column:
    """Parse a Python dict literal such as
    ``{'type': 'Point', 'coordinates': [40.7, -73.9]}`` into a struct
    ``(lat, lon)``; element 0 of ``coordinates`` is the latitude.

    ``u'...'`` prefixes, ``None``, ``True`` and ``False`` are rewritten to JSON
    first.  The struct fields are null when the text does not parse, has no
    coordinates list, or the list holds fewer than two numbers.
    """
    text = _col(c)
    text = F.regexp_replace(text, r"""\bu(['"])""", "$1")
    text = F.regexp_replace(text, r"\bNone\b", "null")
    text = F.regexp_replace(text, r"\bTrue\b", "true")
    text = F.regexp_replace(text, r"\bFalse\b", "false")
    coords = F.from_json(text, "coordinates array<double>").getField("coordinates")

    def point(c: Column) -> Column:
        ok = F.get(c, 0).isNotNull() & F.get(c, 1).isNotNull()
        return F.struct(F.when(ok, F.get(c, 0)).alias("lat"), F.when(ok, F.get(c, 1)).alias("lon"))
    # Inside the function the list is a value, so each text is parsed once and
    # not for every use of the list.
    return F.get(F.transform(F.array(coords), point), 0)


def in_box(lat: Column | str, lon: Column | str, box: Box = NYC_BOX) -> Column:
    """True when the point lies strictly inside the box (edges excluded)."""
    la, lo = _col(lat), _col(lon)
    return ((la > box.lat_min) & (la < box.lat_max)
            & (lo > box.lon_min) & (lo < box.lon_max))


def haversine(lat1: Column | str, lon1: Column | str, lat2: Column | str,
              lon2: Column | str, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points on a sphere of ``radius``."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of the point on the unit sphere."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_distance(distance: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere between two points that lie
    ``distance`` apart along the surface of a sphere of ``radius``."""
    return 2.0 * math.sin(min(distance / (2.0 * radius), math.pi / 2))
