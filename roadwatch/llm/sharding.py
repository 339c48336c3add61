"""Shards of near-equal size that keep similar documents together.

A k-d tree splits the documents along their metadata.  Every node is cut
across its widest dimension at the point that divides its bytes in proportion
to the shards on either side, so the leaves reach the target size together.
The cut is found by rounds of ever finer histograms; no node is ever sorted,
and a value shared by many documents (a dominant source, say) is divided too.

Where single documents are large against a shard, no cut is even.  Neighbouring
leaves therefore exchange some of their large documents at the end.

Nodes of one level are split in the same pass.  Tables of nodes have one row
per node, at most one per shard, which bounds what is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from roadwatch.llm.common import fresh_name, running_start, stored

SHARDS = 40
ROW_BYTES = 16
BINS = 1024
MAX_ERROR = 0.001  # of a shard's bytes, for the place of a cut
# Leaves exchange documents of at least this share of a shard, at most 1,000 to
# a shard, within blocks of neighbouring leaves, until they are this close.
MOVABLE, LEAF_BLOCK, CLOSE = 0.001, 64, 0.002
# A coordinate holds 32 bits of the value and 30 bits that tell equal values apart.
VALUE_BITS, TIE_BITS = 32, 30


def text_coordinate(df: DataFrame, column: str) -> Column:
    """A 32-bit number that orders the strings of a column by the four bytes
    after the prefix that all of them share."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    shared = 0
    while low is not None and shared < min(len(low), len(high)) and low[shared] == high[shared]:
        shared += 1
    piece = F.hex(F.substring(F.encode(F.substring(column, shared + 1, 4), "UTF-8"), 1, 4))
    return F.coalesce(F.conv(F.rpad(piece, 8, "0"), 16, 10).cast("bigint"), F.lit(0))


def number_coordinate(df: DataFrame, column: str) -> Column:
    """A 32-bit number for a non-negative count, on a logarithmic scale."""
    top = df.agg(F.max(F.log1p(F.greatest(F.col(column), F.lit(0))))).first()[0] or 1.0
    scaled = F.log1p(F.greatest(F.col(column), F.lit(0))) / top * (2 ** VALUE_BITS - 1)
    return F.coalesce(scaled.cast("bigint"), F.lit(0))


def _split_points(points: DataFrame, dims: list[str]) -> DataFrame:
    """For every node with more than one shard: the dimension to cut (``dim``)
    and the last coordinate of the left side (``cut``)."""
    open_points = points.filter("shards > 1")
    spread = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(i).alias("dim"), F.min(d).alias("low"),
                       F.max(d).alias("high")) for i, d in enumerate(dims)]
    nodes = open_points.groupBy("node").agg(
        F.array_max(F.array(*spread)).alias("widest"),
        (F.sum("size") * F.floor(F.first("shards") / 2) / F.first("shards")).alias("goal"),
        (F.sum("size") / F.first("shards") * MAX_ERROR).alias("slack"))
    nodes = nodes.select("node", "goal", "slack", F.lit(0).cast("bigint").alias("before"),
                         "widest.dim", "widest.low", "widest.high")
    coarse = True
    while coarse:
        # Sum the bytes of BINS slices of [low, high]; the slice that crosses
        # the goal becomes the next range, until it is small or a single
        # coordinate.  Ranges shrink by BINS, so this takes seven rounds at most.
        width = F.floor((F.col("high") - F.col("low")) / BINS) + 1
        here = open_points.join(F.broadcast(nodes), "node").withColumn("at", F.element_at(F.array(*dims), F.col("dim") + 1))
        bins = (here.filter("at BETWEEN low AND high")
                .groupBy("node", "dim", "goal", "slack", "before", F.floor((F.col("at") - F.col("low")) / width).alias("bin"))
                .agg(F.sum("size").alias("bytes"), F.min("at").alias("low"), F.max("at").alias("high")))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) + F.col("before")
        nodes = stored(bins.withColumn("upto", upto).filter("upto >= goal").groupBy("node", "dim", "goal", "slack")
                       .agg(F.min(F.struct("bin", "low", "high", "upto", "bytes")).alias("b"))
                       .select("node", "dim", "goal", "slack", (F.col("b.upto") - F.col("b.bytes")).alias("before"),
                               "b.low", "b.high", "b.upto"), "shard-cuts")
        coarse = not nodes.filter("low < high AND upto - before > slack").isEmpty()
    # The last slice goes to the side that leaves the smaller error.
    nearer = F.col("upto") - F.col("goal") <= F.col("goal") - F.col("before")
    return nodes.select("node", "dim", F.when(nearer, F.col("high")).otherwise(F.col("low") - 1).alias("cut"))


def assign_shards(points: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``points``, which have ``size``
    and one coordinate per dimension."""
    # A node is known by its first shard and its number of shards.
    points = points.withColumns({"node": F.lit(0), "shards": F.lit(shards)})
    for _ in range(max(shards - 1, 0).bit_length()):
        cuts = F.broadcast(_split_points(points, dims))
        left = F.floor(F.col("shards") / 2).cast("int")
        goes_left = F.element_at(F.array(*dims), F.col("dim") + 1) <= F.col("cut")
        points = stored(points.join(cuts, "node", "left").select(
            *[c for c in points.columns if c not in ("node", "shards")],
            F.when(F.col("cut").isNull() | goes_left, F.col("node")).otherwise(F.col("node") + left).alias("node"),
            F.when(F.col("cut").isNull(), F.col("shards")).when(goes_left, left)
            .otherwise(F.col("shards") - left).alias("shards")), "shard-level")
    return points.drop("shards").withColumnRenamed("node", "shard")


def _best_exchange(given: np.ndarray, taken: np.ndarray, gap: float) -> tuple[float, int, int]:
    """What to move from a full shard (sizes ``given``) against what from an
    emptier one (sorted sizes ``taken``, starting with 0 for nothing) so that
    half of the ``gap`` moves: the error and both positions."""
    wanted = given - gap / 2
    after = np.clip(np.searchsorted(taken, wanted), 1, max(len(taken) - 1, 1))
    choices = np.stack([after - 1, np.minimum(after, len(taken) - 1)])
    errors = np.abs(taken[choices] - wanted)
    best = np.unravel_index(np.argmin(errors), errors.shape)
    return float(errors[best]), int(best[1]), int(choices[best])


def _exchange(leaves: pd.DataFrame) -> pd.DataFrame:
    """New shards for large documents of neighbouring leaves.  Rows with
    ``row_id`` -1 hold the bytes of a leaf that stay where they are."""
    shards, leaf = np.unique(leaves["shard"], return_inverse=True)
    size, movable = leaves["size"].to_numpy(np.int64), leaves["row_id"].to_numpy() >= 0
    target = size.sum() / len(shards)

    def improve() -> bool:
        """Exchange documents between the first two leaves, the most uneven
        before others, that come closer by it."""
        loads = np.bincount(leaf, size, len(shards))
        uneven = np.argsort(-np.abs(loads - target), kind="stable")
        for one in uneven[np.abs(loads[uneven] - target) > CLOSE * target]:
            over = loads[one] > target
            for other in np.argsort(loads if over else -loads, kind="stable"):
                source, goal = (one, other) if over else (other, one)
                gap = loads[source] - loads[goal]
                own, theirs = (np.flatnonzero(movable & (leaf == side)) for side in (source, goal))
                if gap <= 0:
                    break
                if not len(own):
                    continue
                theirs = theirs[np.argsort(size[theirs], kind="stable")]
                error, give, take = _best_exchange(size[own], np.append(0, size[theirs]), gap)
                if error < 0.45 * gap:  # at least a twentieth of the gap moves
                    leaf[own[give]] = goal
                    if take:
                        leaf[theirs[take - 1]] = source
                    return True
        return False

    while improve():
        pass
    return pd.DataFrame({"row_id": leaves["row_id"], "new_shard": shards[leaf]})[movable]


def even_out(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """``placed`` with shards of closer sizes; only large documents move."""
    large = F.col("size") >= MOVABLE * total / shards
    key = F.when(large, F.col("row_id")).otherwise(-1)
    leaves = placed.groupBy("shard", key.alias("row_id")).agg(F.sum("size").alias("size"))
    moves = stored(leaves.withColumn("block", F.floor(F.col("shard") / LEAF_BLOCK)).groupBy("block").applyInPandas(
        lambda rows: _exchange(rows.sort_values(["shard", "size", "row_id"])), "row_id bigint, new_shard int"), "shard-moves")
    return placed.join(moves, "row_id", "left").withColumn("shard", F.coalesce("new_shard", "shard")).drop("new_shard")


def shard_documents(docs: DataFrame, shards: int | None = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """The shard of every document and its gapless ``slot`` there.

    Give the number of ``shards`` or the ``target_bytes`` of one.  A document
    counts its UTF-8 bytes plus 16; a null text has none.  Null metadata sorts
    first.  Repeated rows are placed one by one.  An empty table gives an
    empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = F.octet_length("text")
    base = stored(docs.select("doc_id", (F.coalesce(size, F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
                              F.crc32(text).alias("text_crc32"), "lang", "source",
                              F.monotonically_increasing_id().alias("row_id")), "shard-sizes")
    # The last ten bits tell repeated rows apart.
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(2 ** (TIE_BITS - 10))) * 1024 + F.pmod(F.xxhash64("row_id"), F.lit(1024))
    coordinates = {"x_lang": text_coordinate(base, "lang"), "x_source": text_coordinate(base, "source"),
                   "x_size": number_coordinate(base, "size")}
    points = base.select("doc_id", "size", "text_crc32", "row_id", *[
        (value * 2 ** TIE_BITS + tie).alias(name) for name, value in coordinates.items()])
    rows, total = base.agg(F.count("*"), F.sum("size")).first()
    if shards is None:
        shards = max(1, -(-(total or 0) // target_bytes))
    placed = assign_shards(points, list(coordinates), shards).drop(*coordinates)
    placed = even_out(placed, shards, total or 0).withColumn("one", F.lit(1).cast("bigint"))
    return running_start(placed, ["shard"], ["doc_id", "text_crc32"], "one", "slot", rows) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")


def place_documents(docs: DataFrame, shards: int | None = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with every row's ``shard`` and ``slot`` (with a trailing
    underscore where ``docs`` has such a column)."""
    placed = shard_documents(docs, shards, target_bytes)
    # Rows that share an id are told apart by their order within it.
    places = stored(placed.groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("text_crc32", "size", "shard", "slot"))).alias("places")), "shard-places")
    at, found, key = (fresh_name(docs, name) for name in ("_at", "_places", "_key"))
    text = F.coalesce("text", F.lit(""))
    order = Window.partitionBy("doc_id").orderBy(F.crc32(F.encode(text, "UTF-8")), F.octet_length(text))
    places = places.withColumnsRenamed({"doc_id": key, "places": found})
    joined = docs.withColumn(at, F.row_number().over(order)).join(places, docs["doc_id"].eqNullSafe(places[key]))
    place = F.element_at(found, F.col(at))
    return joined.select(*[docs[c] for c in docs.columns], place["shard"].alias(fresh_name(docs, "shard")),
                         place["slot"].alias(fresh_name(docs, "slot")))


def shard_report(docs: DataFrame) -> DataFrame:
    """Shards of near-equal bytes, with the law they keep."""
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
