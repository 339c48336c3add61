"""Jobs over the raw hourly post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch import tables
from roadwatch.operators import archive as ar
from roadwatch.operators import posts as ps
from roadwatch.plans.text_jobs import incident_classifier, predict_posts

# Lines directly in a day folder under this name are an earlier merged copy
# of that day's hourly files.
MERGED_FILE = r"(^|/)[0-9]{4}/[0-9]{2}/[0-9]{2}/final\.json$"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.ARCHIVE_LINES)


def without_merged_copy(df: DataFrame) -> DataFrame:
    return df.where(~F.col("path").rlike(MERGED_FILE))


def archive_to_post_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per post line of the archive, repeats kept."""
    return ar.flatten_posts(_lines(spark, tables_dir)).select(*ar.POST_COLUMNS)


def dedupe_archive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archived post, from its first copy by path and line."""
    posts = without_merged_copy(archive_to_post_table(spark, tables_dir)).select(
        "post_id", "path", "line_no", "created_at", "user_id", "text", "lat", "lon")
    return ar.dedupe_posts(posts)


def apply_archive_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts not withdrawn by a deletion notice anywhere in it."""
    kept = ar.apply_deletions(dedupe_archive_posts(spark, tables_dir),
                              ar.withdrawn_ids(_lines(spark, tables_dir)))
    return kept.select("post_id", "created_at", "user_id", "text")


def archive_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines per hour folder and kind, for ingest monitoring."""
    return ar.line_quality(_lines(spark, tables_dir))


def archive_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts stored in a later hour folder than their creation hour."""
    return ar.late_records(archive_to_post_table(spark, tables_dir))


def archive_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and users per lower-cased hashtag."""
    posts = without_merged_copy(archive_to_post_table(spark, tables_dir)).select(
        "post_id", "path", "line_no", "user_id", "hashtags")
    return ar.hashtag_counts(ar.dedupe_posts(posts))


def archive_geotagged_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct archived posts geotagged strictly inside the New York box."""
    posts = dedupe_archive_posts(spark, tables_dir)
    return ps.within_box(posts).select("post_id", "lat", "lon", "text")


def classify_archive_posts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Archived post rows inside the New York box that the classifier
    marks as accident reports."""
    trained = incident_classifier(spark, tables_dir, model_dir)
    inside = ps.within_box(archive_to_post_table(spark, tables_dir)).select(
        "path", "line_no", "post_id", "lat", "lon", "text")
    return predict_posts(inside, trained).where(F.col("prediction") == 1).select(
        "path", "line_no", "post_id", "lat", "lon")
