"""Stored tables that grow batch by batch: collected posts and the archive."""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch import tables
from roadwatch.operators import archive as ar
from roadwatch.operators.posts import combine_copies
from roadwatch.session import scratch_path
from roadwatch.sources.merged_table import MergedTable

ARCHIVE_SCHEMA = ("post_id bigint, path string, line_no bigint, created_at timestamp, user_id bigint, text string, "
                  "lat double, lon double, copies bigint, withdrawn boolean")


def post_table(spark: SparkSession, path: str, columns: str) -> MergedTable:
    """The stored post table in ``path``: the latest collected copy of every
    post with the given columns, and its number of ``copies``."""
    return MergedTable(spark, path, f"{columns}, copies bigint", "post_id", combine_copies)


def merge_collected_posts(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Merge collected posts into the stored table in ``path``, one batch per
    week of ``collected_at``, and report what every batch did.

    A week merged by an earlier run stays as it is and is reported as it was.
    """
    stored = post_table(spark, path, ", ".join(f"{c} {kind}" for c, kind in posts.dtypes))
    weeks = posts.groupBy(F.to_date(F.date_trunc("week", "collected_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("rows")).orderBy("week").collect()
    report = []
    for week, rows in weeks:
        batch = posts.where((F.col("collected_at") >= F.lit(week)) & (F.col("collected_at") < F.lit(week + timedelta(days=7))))
        done = stored.merge(week.isoformat(), batch.withColumn("copies", F.lit(1).cast("bigint")))
        report.append((week, rows, done["added"], done["updated"], done["stored"]))
    return spark.createDataFrame(report, "week date, rows bigint, added bigint, updated bigint, stored bigint")


def merge_post_batches(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """What each week of collected posts adds to and updates in a stored post
    table."""
    return merge_collected_posts(spark, tables.load(spark, tables_dir, tables.POSTS),
                                 table_dir or scratch_path(spark, "post-table"))


def _combine_archive(rows: DataFrame) -> DataFrame:
    """One row per post id: its first copy by path and line, and whether any
    notice withdraws it."""
    fields = ["path", "line_no", "created_at", "user_id", "text", "lat", "lon"]
    place = F.when(F.col("path").isNotNull(), F.struct("path", "line_no"))
    return (rows.groupBy("post_id")
            .agg(F.min_by(F.struct(*fields), place).alias("_first"), F.sum("copies").alias("copies"),
                 F.bool_or("withdrawn").alias("withdrawn"))
            .select("post_id", *[F.col("_first")[c].alias(c) for c in fields], "copies", "withdrawn"))


def archive_table(spark: SparkSession, path: str) -> MergedTable:
    """The stored archive in ``path``: one row per post that no notice withdraws.
    Withdrawn ids stay stored out of sight, so a later copy does not return."""
    return MergedTable(spark, path, ARCHIVE_SCHEMA, "post_id", _combine_archive, "path IS NOT NULL AND NOT withdrawn")


def archive_changes(lines: DataFrame) -> DataFrame:
    """What archive lines say about posts: a row per post record, and one per
    withdrawal notice, each with the ``hour`` folder of its line."""
    posts = ar.flatten_posts(lines).select(
        ar.hour_folder().alias("hour"), "post_id", "path", "line_no", "created_at", "user_id", "text", "lat", "lon",
        F.lit(1).cast("bigint").alias("copies"), F.lit(False).alias("withdrawn"))
    notices = ar.notices(lines).select(
        ar.hour_folder().alias("hour"), "post_id", F.lit(0).cast("bigint").alias("copies"), F.lit(True).alias("withdrawn"))
    return posts.unionByName(notices, allowMissingColumns=True)


def merge_archive_hours(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Merge archive lines into the stored table in ``path``, one batch per hour
    folder, and report what every hour added and removed."""
    stored = archive_table(spark, path)
    hour = ar.hour_folder()
    hours = [r[0] for r in lines.select(hour.alias("hour")).distinct().where("hour IS NOT NULL").orderBy("hour").collect()]
    changes = archive_changes(lines.where(hour.isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    report = []
    for name in hours:
        done = stored.merge(name, changes.where(F.col("hour") == name))
        report.append((name, done["added"], done["removed"], done["stored"]))
    changes.unpersist()
    return spark.createDataFrame(report, "hour string, added bigint, removed bigint, stored bigint")


def maintain_archive_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """What each hour of the archive adds to and removes from a stored table of
    its posts."""
    return merge_archive_hours(spark, tables.load(spark, tables_dir, tables.ARCHIVE_LINES),
                               table_dir or scratch_path(spark, "archive-table"))
