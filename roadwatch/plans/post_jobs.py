"""Jobs over the collected posts: ingest, area and time searches, corpus
building and collection statistics."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch import tables
from roadwatch.functions.geo import EARTH_RADIUS_MILES
from roadwatch.operators import posts as ps
from roadwatch.operators.archive import flatten_posts
from roadwatch.operators.ranking import top_k, with_row_index
from roadwatch.operators.tokens import listed_words

# Centre of London, for the "posts near a point" search.
LONDON = (51.5072, -0.1276)
# A point in England, the centre of the collector's day search.
ENGLAND = (52.3555, -1.1743)
HALF_EARTH_MILES = math.pi * EARTH_RADIUS_MILES


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.POSTS)


def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geotagged posts with the geo literal parsed into latitude and
    longitude; rows that do not parse are kept with ``parsed`` false."""
    tagged = ps.with_point(ps.geotagged(_posts(spark, tables_dir)))
    return tagged.select("post_id", "created_at", "text", "geo", "lat", "lon", "parsed")


def posts_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located posts strictly inside the New York box."""
    return ps.within_box(ps.located(_posts(spark, tables_dir))).select("post_id", "lat", "lon", "text")


def posts_in_date_range(spark: SparkSession, tables_dir: str,
                        since: str = "2014-12-24 00:00:00", until: str = "2015-01-02 00:00:00") -> DataFrame:
    """Posts created in the half-open range [since, until), UTC."""
    found = ps.within_dates(_posts(spark, tables_dir), _utc(since), _utc(until))
    return found.select("post_id", "created_at", "collected_at", "text")


def posts_near_point(spark: SparkSession, tables_dir: str, centre: tuple[float, float] = LONDON,
                     miles: float = 10.0) -> DataFrame:
    """Located posts within ``miles`` (haversine) of the centre."""
    near = ps.within_radius(ps.located(_posts(spark, tables_dir)), centre[0], centre[1], miles)
    return near.select("post_id", "lat", "lon", "distance_miles")


def posts_matching_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning one of the search terms, with the terms found."""
    terms = listed_words(tables.load(spark, tables_dir, tables.KEYWORD_LISTS), "search")
    return ps.matching_terms(_posts(spark, tables_dir), terms).select("post_id", "matched")


def newest_posts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` distinct posts."""
    return ps.newest(_posts(spark, tables_dir), n)


def search(posts: DataFrame, since: str, until: str, centre: tuple[float, float] | None,
           miles: float | None, terms: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """A post search: a half-open creation range, an optional circle and
    optional terms, newest ``limit`` if given; one row per post (its latest
    collected copy), text made comma-free for the corpus.

    A radius of half the Earth's circumference or more covers every point,
    so it filters nothing (untagged posts included).
    """
    found = ps.within_dates(posts, _utc(since), _utc(until))
    if centre is not None and miles is not None and miles < HALF_EARTH_MILES:
        found = ps.within_radius(ps.located(found), centre[0], centre[1], miles).drop(
            "lat", "lon", "parsed", "distance_miles")
    if terms:
        found = ps.matching_terms(found, terms).drop("matched")
    latest = ps.latest_copy(found.select("post_id", "created_at", "collected_at", "text",
                                         "favorite_count", "retweet_count"))
    if limit is not None:
        latest = top_k(latest, [F.desc("created_at"), F.asc("post_id")], limit).drop("rank")
    return ps.corpus_lines(latest).select("post_id", "created_at", "text")


def search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day of posts near England (a radius covering the whole Earth) as
    comma-free corpus lines."""
    return search(_posts(spark, tables_dir), "2014-12-30 00:00:00", "2014-12-31 00:00:00",
                  ENGLAND, 46814.0)


def corpus_after_append(corpus: DataFrame, found: DataFrame) -> DataFrame:
    """The corpus after appending search results as new lines: each text is
    split at its line breaks, lines are ordered by creation time then post,
    and new ``doc_id`` values continue from the largest existing one."""
    start = (corpus.agg(F.max("doc_id")).first()[0])
    start = -1 if start is None else start
    lines = found.select("created_at", "post_id",
                         F.posexplode(F.split("text", r"\r\n|\r|\n")).alias("_line", "text"))
    numbered = with_row_index(lines, ["created_at", "post_id", "_line"], "_n")
    new = numbered.select((F.lit(start + 1) + F.col("_n")).alias("doc_id"), "text")
    return corpus.select("doc_id", "text").unionByName(new)


def append_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus after one append of the day search."""
    corpus = tables.load(spark, tables_dir, tables.CORPUS)
    return corpus_after_append(corpus, search_posts(spark, tables_dir))


def top_posting_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most distinct posts."""
    return ps.top_users(_posts(spark, tables_dir), k)


def approx_daily_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posting accounts and exact rows per day."""
    return ps.daily_posters(_posts(spark, tables_dir))


def collection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from creation to first collection, per creation day."""
    return ps.collection_lag(_posts(spark, tables_dir))


def top_geo_points(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` exact coordinates most posted from."""
    counts = ps.point_counts(ps.located(_posts(spark, tables_dir)))
    best = top_k(counts, [F.desc("posts"), F.asc("lat"), F.asc("lon")], k)
    return best.select("rank", "lat", "lon", "posts", "distinct_users")


UPSERT_COLUMNS = ["post_id", "created_at", "collected_at", "user_id", "text", "geo",
                  "retweet_count", "favorite_count"]


def upsert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per post: the latest collected copy wins."""
    return ps.latest_copy(_posts(spark, tables_dir).select(*UPSERT_COLUMNS))


def union_post_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected posts and flattened archive posts in one table, repeats kept."""
    collected = _posts(spark, tables_dir).select(
        F.lit("collected").alias("source"), "post_id", "created_at", "user_id", "text", "geo")
    archived = flatten_posts(tables.load(spark, tables_dir, tables.ARCHIVE_LINES)).select(
        F.lit("archive").alias("source"), "post_id", "created_at", "user_id", "text", "lat", "lon")
    return ps.union_batches(collected, archived).select(
        "source", "post_id", "created_at", "user_id", "text", "geo", "lat", "lon")
