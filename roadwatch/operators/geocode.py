"""Offline reverse geocoding: the nearest gazetteer place within a distance.

Points and places are mapped onto the unit sphere and bucketed into cubes
whose side is the straight-line (chord) length of the search distance.  Any
place within the distance of a point lies in the point's cube or one of its
26 neighbours, so each place is copied into the 27 cubes around it and
joined to points on the cube key: an equi-join, never a cross join.  The
poles and the date line need no special case.  The places of a cube form one
array, and the nearest is picked inside it.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.functions.geo import EARTH_RADIUS_KM, chord_for_distance, haversine, unit_vector
from roadwatch.operators.places import usable_places
from roadwatch.operators.sizing import broadcast_if_small, with_fields_once

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))
PLACE_FIELDS = ("place_id", "place", "suburb", "city")


def _cube(lat: str, lon: str, side: float):
    x, y, z = unit_vector(lat, lon)
    return [F.floor(v / side).cast("bigint") for v in (x, y, z)]


def _places_by_cube(gazetteer: DataFrame, side: float) -> DataFrame:
    """One row per cube with the usable places in it and its 26 neighbours."""
    places = usable_places(gazetteer).select(
        "place_id", F.col("name").alias("place"), "suburb", "city",
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    own = _cube("p_lat", "p_lon", side)
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(own, offset, ("cx", "cy", "cz"))])
                       for offset in _NEIGHBOURS])
    cubes = (places.select(F.struct(*places.columns).alias("_place"), F.inline(around))
             .groupBy("cx", "cy", "cz").agg(F.collect_list("_place").alias("_places")))
    # Size by places, not cubes: every place is held 27 times.
    return broadcast_if_small(cubes, rows=gazetteer.count() * len(_NEIGHBOURS))


def reverse_geocode(points: DataFrame, gazetteer: DataFrame, max_km: float,
                    radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Attach the gazetteer place with the smallest haversine distance not
    above ``max_km`` (ties to the lower ``place_id``) to every row of
    ``points`` (which carry ``lat``/``lon``).

    No row is dropped; the place columns are null without a position or a
    place in range.  Each point meets at most one row of candidates, so the
    rows are read once and never grouped or joined back.
    """
    side = chord_for_distance(max_km, radius_km) * (1 + 1e-9) + 1e-12
    cubes = _places_by_cube(gazetteer, side)
    cube = _cube("lat", "lon", side)
    near = points.join(cubes, (cube[0] == cubes["cx"]) & (cube[1] == cubes["cy"]) & (cube[2] == cubes["cz"]), "left")

    def measured(place: Column) -> Column:
        distance = haversine("lat", "lon", place["p_lat"], place["p_lon"], radius_km)
        return F.struct(distance.alias("distance_km"), *[place[c].alias(c) for c in PLACE_FIELDS])

    in_range = F.filter(F.transform("_places", measured), lambda p: p["distance_km"] <= max_km)
    return with_fields_once(near, F.array_min(in_range)).select(
        *[points[c] for c in points.columns], *PLACE_FIELDS, "distance_km")


def address_line(*parts: str) -> Column:
    """Join the present address parts with ``', '``, text kept exactly; null
    when every part is null."""
    any_present = reduce(lambda a, b: a | b, [F.col(p).isNotNull() for p in parts])
    return F.when(any_present, F.concat_ws(", ", *[F.col(p) for p in parts]))
