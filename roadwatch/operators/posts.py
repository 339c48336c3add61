"""Geotagged posts: parsing, area and time filters, de-duplication and
collection statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from roadwatch.functions.geo import EARTH_RADIUS_MILES, NYC_BOX, Box, haversine, in_box, parse_geo
from roadwatch.functions.text import lowercase, strip_commas, word_tokens
from roadwatch.operators.ranking import top_k
from roadwatch.operators.sizing import spread_rows, with_fields_once


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping repeats; a column missing
    from a batch is null there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def text_and_geo(posts: DataFrame, text: str = "text", geo: str = "geo") -> DataFrame:
    """The two fields the classifier and the area filter use, keyed by post."""
    return posts.select("post_id", F.col(text).alias("text"), F.col(geo).alias("geo"))


def positive_coordinates(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Coordinates of posts predicted to report an accident, repeats kept."""
    return scored.where(F.col(prediction) == 1).select("post_id", "lat", "lon")


def geotagged(posts: DataFrame, geo: str = "geo") -> DataFrame:
    """Posts whose geo field is present and not empty."""
    return posts.where(F.col(geo).isNotNull() & (F.col(geo) != ""))


def with_point(posts: DataFrame, geo: str = "geo") -> DataFrame:
    """Add ``lat``/``lon`` parsed from the geo literal and ``parsed``, true
    when both coordinates were found."""
    point = parse_geo(geo)
    return (with_fields_once(spread_rows(posts), point)
            .withColumn("parsed", F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def located(posts: DataFrame, geo: str = "geo") -> DataFrame:
    """Geotagged posts whose geo literal parses into a point."""
    return with_point(geotagged(posts, geo), geo).where(F.col("parsed"))


def within_box(points: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """Points strictly inside the box; edge points and swapped pairs fall out."""
    return points.where(in_box("lat", "lon", box))


def within_dates(posts: DataFrame, since: datetime | str, until: datetime | str,
                 column: str = "created_at") -> DataFrame:
    """Posts with ``since <= created_at < until``."""
    ts = F.col(column)
    return posts.where((ts >= F.lit(since).cast("timestamp")) & (ts < F.lit(until).cast("timestamp")))


def with_distance(points: DataFrame, lat: float, lon: float,
                  radius: float = EARTH_RADIUS_MILES, name: str = "distance_miles") -> DataFrame:
    """Add the great-circle distance from a centre point."""
    return points.withColumn(name, haversine(F.lit(lat), F.lit(lon), "lat", "lon", radius))


def within_radius(points: DataFrame, lat: float, lon: float, miles: float) -> DataFrame:
    """Points within ``miles`` of the centre, with ``distance_miles``."""
    return with_distance(points, lat, lon).where(F.col("distance_miles") <= miles)


def matching_terms(posts: DataFrame, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Posts whose lower-cased alphabetic tokens contain a search term.

    ``matched`` lists the distinct matching terms in the order of ``terms``.
    """
    tokens = lowercase(word_tokens(text))
    listed = F.array(*[F.lit(t) for t in terms])
    staged = with_fields_once(spread_rows(posts), F.struct(tokens.alias("_tok")))
    return (staged.withColumn("matched", F.filter(listed, lambda t: F.array_contains(F.col("_tok"), t)))
            .where(F.size("matched") > 0)
            .drop("_tok"))


def latest_copy(posts: DataFrame, key: str = "post_id",
                order: Sequence[str] = ("collected_at", "favorite_count", "retweet_count")) -> DataFrame:
    """One row per post: the copy with the latest collection (ties to the
    higher favourite, then retweet count), all columns kept, plus
    ``copies``.  The choice does not depend on row order, and merging the
    result with the same rows again picks the same winner."""
    others = [c for c in posts.columns if c != key]
    rank = F.struct(*[F.col(c) for c in order])
    return (posts.groupBy(key)
            .agg(F.max_by(F.struct(*others), rank).alias("_win"),
                 F.count(F.lit(1)).alias("copies"))
            .select(key, *[F.col("_win").getField(c).alias(c) for c in others], "copies"))


def combine_copies(rows: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per post from rows that already count ``copies``: the same
    choice as :func:`latest_copy`, with the copies added up."""
    others = [c for c in rows.columns if c not in (key, "copies")]
    rank = F.struct("collected_at", "favorite_count", "retweet_count")
    return (rows.groupBy(key)
            .agg(F.max_by(F.struct(*others), rank).alias("_win"), F.sum("copies").alias("copies"))
            .select(key, *[F.col("_win").getField(c).alias(c) for c in others], "copies"))


def merge_posts(stored: DataFrame, batch: DataFrame, key: str = "post_id") -> DataFrame:
    """Merge a batch of collected rows into a table produced by
    :func:`latest_copy`; ``copies`` accumulates.  A batch given twice counts
    twice: :class:`roadwatch.sources.merged_table.MergedTable` remembers which
    batches it holds."""
    others = [c for c in stored.columns if c not in (key, "copies")]
    return combine_copies(stored.unionByName(batch.select(key, *others, F.lit(1).cast("bigint").alias("copies"))), key)


def newest(posts: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` distinct posts (latest-collected copy of each),
    ranked by creation time descending, then ``post_id``."""
    distinct = posts.groupBy("post_id").agg(
        F.max_by("created_at", "collected_at").alias("created_at"))
    return top_k(distinct, [F.desc("created_at"), F.asc("post_id")], n).select(
        "rank", "post_id", "created_at")


def corpus_lines(posts: DataFrame, text: str = "text") -> DataFrame:
    """Post text with every comma deleted, ready for a line-based corpus."""
    return posts.withColumn(text, strip_commas(text))


def top_users(posts: DataFrame, k: int) -> DataFrame:
    """The ``k`` accounts with the most distinct posts.

    Distinct posts per account are counted by two aggregations, keyed by
    (user, post) and then by user, so an account holding a large share of all
    rows is combined map-side rather than gathered into one task.  The screen
    name is the one on the account's latest-collected row (ties to the
    smallest name), looked up only for the ``k`` winners.
    """
    per_post = posts.groupBy("user_id", "post_id").agg(F.count(F.lit(1)).alias("_rows"))
    counts = per_post.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    best = top_k(counts, [F.desc("posts"), F.asc("user_id")], k)
    total = posts.agg(F.count_distinct("post_id")).first()[0] or 0
    winners = posts.join(F.broadcast(best.select("user_id")), "user_id", "left_semi")
    names = (winners.groupBy("user_id")
             .agg(F.min_by("screen_name", F.struct(
                 (F.lit(0) - F.unix_micros("collected_at")), F.col("screen_name"))).alias("screen_name")))
    return (best.join(names, "user_id", "left")
            .select("rank", "user_id", "screen_name", "posts",
                    (F.col("posts") / F.lit(total)).cast("double").alias("share")))


def point_counts(points: DataFrame) -> DataFrame:
    """Rows and distinct users per exact (lat, lon) point."""
    per_user = points.groupBy("lat", "lon", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_user.groupBy("lat", "lon")
            .agg(F.sum("_n").alias("posts"), F.count("user_id").alias("distinct_users")))


def daily_posters(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posting accounts per UTC day (HyperLogLog++
    sketches, merged across tasks) and the exact row count."""
    return (posts.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("posters"),
                 F.count(F.lit(1)).alias("posts")))


def collection_lag(posts: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Delay between creation and first collection, per creation day.

    Only each post's earliest-collected row counts.  Both picks use
    fixed-width values, so they stay in a hash aggregate with map-side
    combining.
    """
    lag = (F.unix_micros("collected_at") - F.unix_micros("created_at")) / 1e6
    first = (posts.groupBy("post_id")
             .agg(F.min_by(lag, "collected_at").alias("lag"),
                  F.min_by("created_at", "collected_at").alias("created_at")))
    return (first.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("lag") > late_seconds).alias("over_1_hour"),
                 F.max("lag").alias("max_lag_seconds")))
