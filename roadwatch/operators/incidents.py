"""Incidents behind located accident posts: which posts report the same one,
which official collision they report, and both sides day by day.

Distance and time limits are turned into keys.  Places and times fall into
blocks a few limits wide.  One side of a comparison stands in its own block, the
other in every block that its limits reach into, mostly just one or two, so all
comparisons are equi-joins.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.functions.clock import MINUTE, clock_reading, reading_date, written_reading
from roadwatch.functions.geo import EARTH_RADIUS_KM, NYC_BOX, Box, chord_for_distance, haversine, in_box, unit_vector
from roadwatch.operators.components import linked_groups
from roadwatch.operators.sizing import shuffled
from roadwatch.session import kept

SAME_KM, SAME_MINUTES = 0.5, 30
REPORT_KM, REPORT_MINUTES = 1.0, 60

# Blocks are so many limits wide, at least 2.  Wider ones need fewer copies of a
# row, but hold more rows to compare.
BLOCK_LIMITS = 3
BLOCK = ["block_x", "block_y", "block_z", "block_time"]


def cube(lat: Column | str, lon: Column | str, side: float) -> list[Column]:
    """The cube of a point on the unit sphere as three numbers."""
    return [F.floor(v / side).cast("bigint") for v in unit_vector(lat, lon)]


def around(cells: list[Column]) -> Column:
    """The 27 cubes around a cube as an array of (cx, cy, cz)."""
    return F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cells, step, ("cx", "cy", "cz"))])
                     for step in itertools.product((-1, 0, 1), repeat=3)])


def _widths(km: float, limit: int) -> list[float]:
    return [BLOCK_LIMITS * w for w in [chord_for_distance(km)] * 3 + [limit]]


def own_block(lat: str, lon: str, at: Column, km: float, limit: int) -> list[Column]:
    """The block of a place and a time, for limits of ``km`` and ``limit``."""
    return [F.floor(v / w).cast("bigint").alias(n) for v, w, n in zip([*unit_vector(lat, lon), at], _widths(km, limit), BLOCK)]


def in_reached_blocks(rows: DataFrame, lat: str, lon: str, first: Column, last: Column, km: float, limit: int) -> DataFrame:
    """Each row once for every block within ``km`` of its place and from ``first``
    to ``last``, which lie at most two ``limit`` apart."""
    reach = chord_for_distance(km) * (1 + 1e-9)
    ends = [(v - reach, v + reach) for v in unit_vector(lat, lon)] + [(first, last)]
    marked = rows.select("*", *[F.floor(e / w).cast("bigint").alias(f"{n}_{i}")
                                for pair, w, n in zip(ends, _widths(km, limit), BLOCK) for i, e in enumerate(pair)])
    # No span is wider than a block, so its ends lie in all blocks it touches.
    corners = [F.struct(*[F.col(f"{n}_{i}").alias(n) for n, i in zip(BLOCK, corner)]) for corner in itertools.product((0, 1), repeat=4)]
    return marked.select(*rows.columns, F.inline(F.array_distinct(F.array(*corners))))


def within(km: float, lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Whether two places lie within ``km``; most others differ enough in latitude
    to need no exact distance."""
    degrees = math.degrees(km / EARTH_RADIUS_KM) * (1 + 1e-9)
    return (F.abs(F.col(lat) - F.col(other_lat)) <= degrees) & (haversine(lat, lon, other_lat, other_lon) <= km)


def same_incident_links(reports: DataFrame, km: float = SAME_KM, minutes: int = SAME_MINUTES) -> DataFrame:
    """Links between posts (``a``, ``b``) that join exactly the posts within
    ``km`` and ``minutes`` of each other, directly or through others.

    ``reports`` has ``post_id``, ``created_at``, ``lat`` and ``lon``.  All posts of
    one point and time slot are near each other.  Only the first and last of
    them matter to others, so they count as one spot, however many there are.
    Spots of one slot within a cube whose diagonal is the distance limit need
    no comparison either: each is linked to the smallest.  That one stands for
    the cube, and cubes near each other get one link, however many of their
    spots are near.
    """
    limit = minutes * MINUTE
    moment = F.unix_micros("created_at")
    # A post is in one spot for each place and time that its rows give.
    rows = reports.select("post_id", "lat", "lon", moment.alias("at"), F.floor(moment / limit).alias("slot"))
    spots = kept(rows.groupBy("lat", "lon", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("post_id").alias("spot")), "report-spots")
    in_spot = rows.join(shuffled(spots), ["lat", "lon", "slot"]).select(F.col("post_id").alias("a"), F.col("spot").alias("b"))

    tight = spots.select("*", *[c.alias(n) for c, n in zip(
        cube("lat", "lon", chord_for_distance(km) / math.sqrt(3) * (1 - 1e-9)), ("tx", "ty", "tz"))])
    cubes = tight.groupBy("slot", "tx", "ty", "tz").agg(F.min("spot").alias("cube"))
    placed = kept(tight.join(shuffled(cubes), ["slot", "tx", "ty", "tz"]).drop("tx", "ty", "tz"), "report-cubes")
    in_cube = placed.select(F.col("spot").alias("a"), F.col("cube").alias("b"))

    # Blocks hold whole slots: a spot meets those of its slot and the one before.
    earlier = placed.select("cube", "lat", "lon", "last", "slot", *own_block("lat", "lon", F.col("slot"), km, 1))
    later = in_reached_blocks(placed.select(*[F.col(c).alias(f"b_{c}") for c in ("cube", "lat", "lon", "first", "slot")]),
                              "b_lat", "b_lon", F.col("b_slot") - 1, F.col("b_slot"), km, 1)
    same_slot = (F.col("b_slot") == F.col("slot")) & (F.col("cube") < F.col("b_cube"))
    next_slot = (F.col("b_slot") == F.col("slot") + 1) & (F.col("b_first") - F.col("last") <= limit)
    near = earlier.join(shuffled(later), BLOCK).filter((same_slot | next_slot) & within(km, "lat", "lon", "b_lat", "b_lon"))
    return in_spot.union(in_cube).union(near.select(F.col("cube").alias("a"), F.col("b_cube").alias("b")).distinct())


def incidents(reports: DataFrame, km: float = SAME_KM, minutes: int = SAME_MINUTES) -> DataFrame:
    """One row per incident: largest sets of posts that share their id or lie
    within ``km`` and ``minutes``, directly or through others.

    ``reports`` also has ``user_id``.  ``incident_id`` is the lowest post id; the
    point is that of the earliest row.  Repeated rows change nothing, and an
    empty table gives an empty result.
    """
    rows = kept(reports.select("post_id", "user_id", "created_at", "lat", "lon").distinct(), "reports")
    groups = linked_groups(same_incident_links(rows, km, minutes))
    # Posts and accounts are counted in two steps, so that an incident with a
    # large share of all posts is combined before it is gathered.
    placed = rows.join(shuffled(groups.withColumnRenamed("member", "post_id")), "post_id")
    first = F.struct("created_at", "post_id", "lat", "lon")
    by_post = placed.groupBy("group", "post_id").agg(F.min(first).alias("first"), F.max("created_at").alias("last_at"))
    by_user = placed.select("group", "user_id").distinct().groupBy("group").agg(F.count("user_id").alias("accounts"))
    totals = by_post.groupBy("group").agg(F.min("first").alias("first"), F.max("last_at").alias("last_at"), F.count("*").alias("posts"))
    return totals.join(shuffled(by_user), "group").select(
        F.col("group").alias("incident_id"), F.col("first.created_at").alias("first_at"), "last_at",
        "first.lat", "first.lon", "posts", "accounts")


def confirmations(new: DataFrame, known: DataFrame, km: float = SAME_KM, minutes: int = SAME_MINUTES) -> DataFrame:
    """Which accounts confirm which posts: ``post_id``, ``account`` and
    ``confirmed_at``, when the later of both reports was collected.

    Two reports confirm each other when their posts and accounts differ and
    they lie within ``km`` and ``minutes``.  Pairs have one side in ``new`` and
    the other in ``known``, which also holds the new ones; both sides of a pair
    are returned.  Reports have ``post_id``, ``user_id``, ``created_at``,
    ``collected_at``, ``lat`` and ``lon``.
    """
    limit = minutes * MINUTE
    at = F.unix_micros("created_at")
    report = F.struct("post_id", "user_id", "collected_at", "lat", "lon", at.alias("at"))
    here = in_reached_blocks(new.select(report.alias("a")), "a.lat", "a.lon", F.col("a.at") - limit, F.col("a.at") + limit, km, limit)
    there = known.select(report.alias("b"), *own_block("lat", "lon", at, km, limit))
    pairs = here.join(shuffled(there), BLOCK).filter(
        (F.abs(F.col("a.at") - F.col("b.at")) <= limit) & (F.col("a.post_id") != F.col("b.post_id"))
        & (F.col("a.user_id") != F.col("b.user_id")) & within(km, "a.lat", "a.lon", "b.lat", "b.lon"))
    later = F.greatest("a.collected_at", "b.collected_at").alias("confirmed_at")
    sides = [F.struct(F.col(f"{x}.post_id").alias("post_id"), F.col(f"{y}.user_id").alias("account"), later) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*sides))).groupBy("post_id", "account").agg(F.min("confirmed_at").alias("confirmed_at"))


def match_collisions(reports: DataFrame, collisions: DataFrame, km: float = REPORT_KM,
                     minutes: int = REPORT_MINUTES) -> DataFrame:
    """``reports`` with the collision each most likely reports: the nearest (then
    the lowest id) within ``km`` that happened 0 to ``minutes`` minutes before.

    Collisions carry New York clock times; those without a position or a
    usable time match nothing.  Every report row comes back once, with nulls
    where there is no candidate.
    """
    limit = minutes * MINUTE
    happened = written_reading("crash_date", "crash_time")
    usable = collisions.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "collision_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"), happened.alias("happened"))
    usable = usable.filter(F.col("happened").isNotNull())
    keyed = in_reached_blocks(usable, "c_lat", "c_lon", F.col("happened"), F.col("happened") + limit, km, limit)
    at = clock_reading("created_at")
    spots = reports.select("created_at", "lat", "lon").distinct().select("*", at.alias("at"), *own_block("lat", "lon", at, km, limit))
    distance, delay = haversine("lat", "lon", "c_lat", "c_lon"), F.col("at") - F.col("happened")
    best = (spots.join(shuffled(keyed), BLOCK)
            .filter(delay.between(0, limit) & within(km, "lat", "lon", "c_lat", "c_lon"))
            .select("created_at", "lat", "lon", F.struct(
                distance.alias("distance_km"), "collision_id", (delay / MINUTE).cast("double").alias("minutes")).alias("found"))
            .groupBy("created_at", "lat", "lon").agg(F.min("found").alias("found")))
    return reports.join(shuffled(best), ["created_at", "lat", "lon"], "left").select(
        *[reports[c] for c in reports.columns], "found.collision_id", "found.distance_km", "found.minutes")


def daily_comparison(reports: DataFrame, collisions: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """Located accident posts beside official collisions in the same box, per
    New York calendar day; a side without rows on a day gives 0."""
    day = reading_date(clock_reading("created_at"))
    per_post = reports.groupBy(day.alias("day"), "post_id").agg(F.count("*").alias("rows"))
    posts = per_post.groupBy("day").agg(F.sum("rows").alias("posts"), F.count("*").alias("distinct_posts"))
    official = collisions.filter(in_box("latitude", "longitude", box)).groupBy(F.col("crash_date").alias("day")).agg(
        F.count("*").alias("accidents"), F.sum(F.coalesce("persons_injured", F.lit(0))).cast("bigint").alias("injured"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posts", "distinct_posts", "accidents", "injured")]
    return posts.join(official, "day", "full").select("day", *counts)
