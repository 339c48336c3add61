"""Accident clusters by density.

An accident is dense when enough accidents lie near it.  Dense accidents that
are near each other form a cluster, and other accidents near a dense one join
it.  Accidents of one point are handled as one spot.

Spots fall into small cubes whose diagonal is the distance limit.  A cube that
holds enough accidents is full: all of them are dense and belong together, so
none is compared with another there.  Only the few accidents of other cubes
are compared with what lies around them, and full cubes with full cubes only
where nothing else joins them.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, functions as F

from roadwatch.functions.geo import chord_for_distance, haversine
from roadwatch.operators.components import linked_groups
from roadwatch.operators.incidents import around, cube
from roadwatch.operators.sizing import shuffled
from roadwatch.session import kept

NEAR_KM = 0.2
DENSE_FROM = 10
# Cubes further than two steps away along an axis are out of reach.  One of
# each pair of opposite steps is enough.
_STEPS = [s for s in itertools.product(range(-2, 3), repeat=3) if s > (0, 0, 0)]


def _spots(accidents: DataFrame, km: float, dense_from: int) -> DataFrame:
    """One row per distinct point: its accidents, its cube (``tx``, ``ty``, ``tz``)
    and the ``hub`` of a full cube, the smallest spot in it (null elsewhere)."""
    side = chord_for_distance(km) / math.sqrt(3) * (1 - 1e-9)
    points = accidents.filter("lat IS NOT NULL AND lon IS NOT NULL").groupBy("lat", "lon").agg(
        F.min("row_index").alias("spot"), F.count("*").alias("accidents"),
        F.count_if(F.col("accident_severity") == 1).alias("fatal"),
        F.sum(F.coalesce("casualties", F.lit(0))).alias("casualties"))
    points = kept(points.select("*", *[c.alias(n) for c, n in zip(cube("lat", "lon", side), ("tx", "ty", "tz"))]), "accident-spots")
    full = points.groupBy("tx", "ty", "tz").agg(F.min("spot").alias("hub"), F.sum("accidents").alias("inside"))
    hubs = full.filter(F.col("inside") >= dense_from).drop("inside")
    return kept(points.join(shuffled(hubs), ["tx", "ty", "tz"], "left"), "accident-spots")


def _near_pairs(spots: DataFrame, km: float) -> DataFrame:
    """Every ``spot`` outside full cubes with each ``other`` spot near it, itself
    included."""
    cells = cube("lat", "lon", chord_for_distance(km) * (1 + 1e-9))
    left = spots.filter("hub IS NULL").select("spot", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), F.inline(around(cells)))
    right = spots.select(F.col("spot").alias("other"), "lat", "lon", "accidents", *[c.alias(n) for c, n in zip(cells, ("cx", "cy", "cz"))])
    return kept(left.join(shuffled(right), ["cx", "cy", "cz"]).filter(haversine("s_lat", "s_lon", "lat", "lon") <= km)
                .select("spot", "other", "accidents"), "near-accidents")


def _joined_full_cubes(spots: DataFrame, links: DataFrame, km: float) -> DataFrame:
    """The groups that ``links`` and near spots of different full cubes form.

    Hubs are compared first.  Of the cubes in reach of each other, only those
    that then still belong to different groups have their spots compared.
    """
    full = spots.filter("hub IS NOT NULL")
    hubs = full.filter("hub = spot").select("hub", "lat", "lon", "tx", "ty", "tz")
    steps = F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(("tx", "ty", "tz"), s)]) for s in _STEPS])
    ahead = hubs.select(F.col("hub").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.inline(steps))
    pairs = kept(ahead.join(shuffled(hubs), ["tx", "ty", "tz"]).select(
        "a", F.col("hub").alias("b"), (haversine("a_lat", "a_lon", "lat", "lon") <= km).alias("near")), "cube-pairs")
    groups = linked_groups(links.union(pairs.filter("near").select("a", "b")).union(hubs.select("hub", "hub")))

    def group_of(side: str) -> DataFrame:
        return shuffled(groups.select(F.col("member").alias(side), F.col("group").alias(f"{side}_group")))
    apart = pairs.join(group_of("a"), "a").join(group_of("b"), "b").filter("a_group != b_group")
    own = full.select(F.col("hub").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    met = apart.join(shuffled(own), "a").join(shuffled(full.select(F.col("hub").alias("b"), "lat", "lon")), "b").filter(
        haversine("a_lat", "a_lon", "lat", "lon") <= km).select("a_group", "b_group").distinct()
    return linked_groups(groups.select("member", "group").union(met))


def accident_clusters(accidents: DataFrame, km: float = NEAR_KM, dense_from: int = DENSE_FROM) -> DataFrame:
    """One row per cluster of accidents.

    ``accidents`` has ``row_index``, ``lat``, ``lon``, ``accident_severity`` and
    ``casualties``, one row per accident; those without a position are left
    out.  An accident is dense with ``dense_from`` accidents, itself included,
    within ``km``.  ``cluster_id`` is the lowest ``row_index`` of the dense ones,
    and ``lat`` and ``lon`` are their means.  An accident that is not dense may
    belong to several clusters.
    """
    spots = _spots(accidents, km, dense_from)
    near = _near_pairs(spots, km)
    crowded = near.groupBy("spot").agg(F.sum("accidents").alias("around")).filter(F.col("around") >= dense_from)
    # Every dense spot with the member that stands for it in the links.
    dense = kept(spots.filter("hub IS NOT NULL").select("spot", "hub").union(crowded.select("spot", F.col("spot").alias("hub"))), "dense-spots")
    reached = near.select("spot", "other").join(shuffled(dense.select(F.col("spot").alias("other"), F.col("hub").alias("other_hub"))), "other")
    links = reached.join(shuffled(dense), "spot").select("hub", "other_hub")
    groups = _joined_full_cubes(spots, links, km)

    inner = dense.join(shuffled(groups), dense["hub"] == groups["member"]).select("spot", "group", F.lit(True).alias("is_dense"))
    edge = reached.join(shuffled(dense), "spot", "left_anti").join(shuffled(groups), F.col("other_hub") == groups["member"]).select(
        "spot", "group", F.lit(False).alias("is_dense")).distinct()
    weight = F.when(F.col("is_dense"), F.col("accidents"))
    return inner.union(edge).join(shuffled(spots), "spot").groupBy(F.col("group").alias("cluster_id")).agg(
        F.sum("accidents").alias("accidents"), F.sum(weight).alias("dense"), F.sum("fatal").alias("fatal"),
        F.sum("casualties").alias("casualties"), (F.sum(F.col("lat") * weight) / F.sum(weight)).alias("lat"),
        (F.sum(F.col("lon") * weight) / F.sum(weight)).alias("lon"))
