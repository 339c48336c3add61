"""The raw post archive: line kinds, flattening, de-duplication, deletions
and folder statistics.

Archive lines are parsed once with an explicit schema (no inference pass).
A line is a post when it parses as a JSON object with a numeric ``id`` and a
``text``, a deletion notice when it carries ``delete``, empty when it holds
only white space, and broken otherwise (for example a record cut off
mid-way).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.operators.sizing import broadcast_if_small, spread_rows, with_fields_once

ARCHIVE_FIELDS = (
    "id: bigint, text: string, lang: string, timestamp_ms: string, created_at: string, "
    "user: struct<id: bigint, screen_name: string>, "
    "geo: struct<coordinates: array<double>>, "
    "entities: struct<hashtags: array<struct<text: string>>>, "
    "delete: struct<status: struct<id: bigint>>"
)
# The hour folder of a path such as .../2017/07/01/13/file.json.
HOUR_FOLDER_PATTERN = r"(^|/)[0-9]{4}/[0-9]{2}/[0-9]{2}/([0-9]{2})/[^/]+$"

POST_COLUMNS = ["path", "line_no", "post_id", "created_at", "user_id", "screen_name", "text",
                "lang", "lat", "lon", "hashtags"]


def parsed(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_j``, the line parsed with the archive schema, and ``kind``."""
    # Read as the only element of an array: two records fused on one line then
    # fail to parse.  A line that closes that array itself may still pass with
    # anything behind it, but not as the value of an object too.
    records = F.from_json(F.concat(F.lit("["), F.col(line), F.lit("]")), f"array<struct<{ARCHIVE_FIELDS}>>")
    alone = F.from_json(F.concat(F.lit('{"r":'), F.col(line), F.lit("}")), "r struct<id: bigint, delete: struct<status: struct<id: bigint>>>")
    # Both are read several times below, but computed once per line.
    once = with_fields_once(spread_rows(lines), F.struct(records.alias("_records"), alone["r"].isNotNull().alias("_alone")))
    j = F.when((F.size("_records") == 1) & F.col("_alone"), F.get("_records", 0))
    kind = (F.when(F.col(line).rlike(r"^\s*$"), "empty")
            .when(j.getField("id").isNotNull() & j.getField("text").isNotNull(), "post")
            .when(j.getField("delete").isNotNull(), "delete")
            .otherwise("broken"))
    return once.select(*lines.columns, j.alias("_j"), kind.alias("kind"))


def hour_folder(path: str = "path") -> Column:
    """The two-digit hour folder of a path, null for files directly in the
    day folder."""
    h = F.regexp_extract(F.col(path), HOUR_FOLDER_PATTERN, 2)
    return F.when(h != "", h)


def line_quality(lines: DataFrame) -> DataFrame:
    """Lines per (hour folder, kind)."""
    return (parsed(lines).groupBy(hour_folder().alias("hour_folder"), "kind")
            .agg(F.count(F.lit(1)).alias("lines")))


def flatten_posts(lines: DataFrame) -> DataFrame:
    """One typed row per post line, repeats kept."""
    p = parsed(lines).where(F.col("kind") == "post")
    coords = F.col("_j.geo.coordinates")
    return p.select(
        "path", "line_no",
        F.col("_j.id").alias("post_id"),
        F.timestamp_millis(F.col("_j.timestamp_ms").try_cast("bigint")).alias("created_at"),
        F.col("_j.user.id").alias("user_id"),
        F.col("_j.user.screen_name").alias("screen_name"),
        F.col("_j.text").alias("text"),
        F.col("_j.lang").alias("lang"),
        F.get(coords, 0).alias("lat"),
        F.get(coords, 1).alias("lon"),
        F.coalesce(F.transform(F.col("_j.entities.hashtags"), lambda h: h["text"]),
                   F.array().cast("array<string>")).alias("hashtags"))


def broken_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither posts, deletion notices nor empty."""
    return parsed(lines).where(F.col("kind") == "broken").select("path", "line_no", "line")


def dedupe_posts(posts: DataFrame, exclude_paths: tuple[str, ...] = ()) -> DataFrame:
    """One row per post id, from the copy with the smallest path, then line
    number; ``copies`` counts the copies.  Lines of ``exclude_paths`` (an
    earlier merged copy of the archive) are left out first."""
    src = posts.where(~F.col("path").isin(*exclude_paths)) if exclude_paths else posts
    others = [c for c in src.columns if c != "post_id"]
    return (src.groupBy("post_id")
            .agg(F.min_by(F.struct(*others), F.struct("path", "line_no")).alias("_f"),
                 F.count(F.lit(1)).alias("copies"))
            .select("post_id", *[F.col("_f").getField(c).alias(c) for c in others], "copies"))


def notices(lines: DataFrame) -> DataFrame:
    """The ``post_id`` that each deletion notice names, with its path."""
    return (parsed(lines).where(F.col("_j.delete.status.id").isNotNull())
            .select("path", F.col("_j.delete.status.id").alias("post_id")))


def withdrawn_ids(lines: DataFrame) -> DataFrame:
    """Distinct post ids named by deletion notices, from any path."""
    return notices(lines).select("post_id").distinct()


def apply_deletions(posts: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Posts whose id no deletion notice withdraws.  The order in which
    notices and posts arrive does not matter."""
    return posts.join(broadcast_if_small(withdrawn), "post_id", "left_anti")


def late_records(posts: DataFrame) -> DataFrame:
    """Per hour folder: records, records created in an earlier hour, and the
    largest delay in hours."""
    folder = hour_folder().cast("int")
    created = F.hour("created_at")
    df = posts.where(hour_folder().isNotNull()).select(folder.alias("folder_hour"),
                                                       created.alias("created_hour"))
    delay = F.col("folder_hour") - F.col("created_hour")
    return (df.groupBy("folder_hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(delay > 0).alias("late"),
                 F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_hours")))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts and users per lower-cased hashtag; a post using a tag
    several times counts once.  Both counts are two-step aggregations, so a
    very popular tag is combined map-side."""
    tags = (posts.select("post_id", "user_id", F.explode(F.array_distinct(
        F.transform("hashtags", lambda t: F.lower(t)))).alias("hashtag")))
    per_user = tags.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("_posts"))
    return (per_user.groupBy("hashtag")
            .agg(F.sum("_posts").alias("posts"), F.count("user_id").alias("users")))


def to_csv_columns(posts: DataFrame) -> DataFrame:
    """Flattened posts with nested fields as JSON text, ready for CSV."""
    return posts.withColumn("hashtags", F.to_json("hashtags"))
