"""Jobs that set accident posts beside each other and beside official New York
collision records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch import tables
from roadwatch.operators import incidents as inc
from roadwatch.plans.text_jobs import located_incidents


def _reports(spark: SparkSession, tables_dir: str, model_dir: str | None, *columns: str) -> DataFrame:
    return located_incidents(spark, tables_dir, model_dir).select("post_id", "created_at", "lat", "lon", *columns)


def _collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.NYC_COLLISIONS)


def incidents_from_posts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Incidents behind the located accident posts, each counted once."""
    return inc.incidents(_reports(spark, tables_dir, model_dir, "user_id"))


def match_posts_to_collisions(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The official collision that each located accident post most likely
    reports, or none."""
    return inc.match_collisions(_reports(spark, tables_dir, model_dir), _collisions(spark, tables_dir))


def incident_posts_vs_accidents_per_day(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Located accident posts beside official collisions, per New York day."""
    return inc.daily_comparison(_reports(spark, tables_dir, model_dir), _collisions(spark, tables_dir))
