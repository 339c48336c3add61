"""Offline reverse geocoding of accidents and posts against the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch import tables
from roadwatch.operators import posts as ps
from roadwatch.operators.accidents import accident_points
from roadwatch.operators.geocode import address_line, reverse_geocode
from roadwatch.operators.mentions import places_named
from roadwatch.plans.text_jobs import incident_classifier, predict_posts


def reverse_geocode_accidents(spark: SparkSession, tables_dir: str, max_km: float = 1.0) -> DataFrame:
    """Every accident with the nearest gazetteer place within ``max_km``."""
    points = accident_points(tables.load(spark, tables_dir, tables.ACCIDENTS)).select("row_index", "lat", "lon")
    gazetteer = tables.load(spark, tables_dir, tables.GAZETTEER)
    return reverse_geocode(points, gazetteer, max_km).select(
        "row_index", "place_id", "place", "suburb", "city", "distance_km")


def address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reverse-geocoded address of each accident as one display line."""
    return reverse_geocode_accidents(spark, tables_dir).select(
        "row_index", address_line("place", "suburb", "city").alias("address"))


def reverse_geocode_posts(spark: SparkSession, tables_dir: str, max_km: float = 2.0) -> DataFrame:
    """Every located post with the nearest gazetteer place within ``max_km``."""
    posts = ps.located(tables.load(spark, tables_dir, tables.POSTS).select("post_id", "geo"))
    gazetteer = tables.load(spark, tables_dir, tables.GAZETTEER)
    return reverse_geocode(posts, gazetteer, max_km).select(
        "post_id", "lat", "lon", "place_id", "place", "city", "distance_km")


def incident_posts_by_place(spark: SparkSession, tables_dir: str, max_km: float = 2.0,
                            model_dir: str | None = None) -> DataFrame:
    """Classifier-positive posts per nearest place, beside the accident
    ranked places; posts with no place in range form the null group."""
    classifier = incident_classifier(spark, tables_dir, model_dir)
    posts = ps.located(tables.load(spark, tables_dir, tables.POSTS).select("post_id", "text", "geo"))
    positive = predict_posts(posts, classifier).where(F.col("prediction") == 1).select("post_id", "lat", "lon")
    placed = reverse_geocode(positive, tables.load(spark, tables_dir, tables.GAZETTEER), max_km)
    per_post = placed.groupBy("place_id", "post_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("place").alias("place"))
    return (per_post.groupBy("place_id")
            .agg(F.first("place").alias("place"), F.sum("_rows").alias("posts"),
                 F.count(F.lit(1)).alias("distinct_posts")))


def place_names_in_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer places that posts without usable coordinates name in their
    text."""
    posts = tables.load(spark, tables_dir, tables.POSTS).select("post_id", "text", "geo")
    return places_named(ps.with_point(posts).where(~F.col("parsed")), tables.load(spark, tables_dir, tables.GAZETTEER))
