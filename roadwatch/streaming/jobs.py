"""Streaming jobs: archive ingest with upserts, hourly post counts that
accept late rows, live scoring of incoming posts, and alerts for accidents that
a second account reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.clock import MINUTE
from roadwatch.operators import archive as ar
from roadwatch.operators import posts as ps
from roadwatch.operators.classifier import NaiveBayesModel
from roadwatch.operators.incidents import SAME_MINUTES, confirmations
from roadwatch.operators.tokens import Vocabulary, with_clean_tokens, with_features
from roadwatch.sources.archive_files import relative_path
from roadwatch.sources.lines import number_lines
from roadwatch.streaming.versioned import read_all_batches, write_batch

ARCHIVE_LINE_SCHEMA = "path string, line_no bigint, line string"
ARCHIVE_COLUMNS = ["post_id", "path", "line_no", "created_at", "user_id", "text", "lat", "lon"]
ARCHIVE_TABLE_SCHEMA = ("post_id bigint, path string, line_no bigint, created_at timestamp, "
                        "user_id bigint, text string, lat double, lon double, copies bigint")
QUARANTINE_SCHEMA = "path string, line_no bigint, line string"
HOURLY_SCHEMA = "hour timestamp, posts bigint, geotagged bigint, late bigint"
LOCATED_SCHEMA = "post_id bigint, lat double, lon double"
REPORT_SCHEMA = "post_id bigint, user_id bigint, created_at timestamp, collected_at timestamp, lat double, lon double"
CONFIRMATION_SCHEMA = "post_id bigint, account bigint, confirmed_at timestamp"
ALERT_SCHEMA = "post_id bigint, confirmed_at timestamp"


def _writer(stream: DataFrame, checkpoint: str, available_now: bool):
    """A stream writer with its checkpoint; ``available_now`` processes what
    has arrived and stops, otherwise a micro-batch runs every 30 seconds."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime="30 seconds")


# -- archive ingest ---------------------------------------------------------

def archive_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under an archive folder tree as a stream of raw lines,
    tagged with their file and split so each micro-batch can number them.

    Spark's file source skips names that start with ``_`` or ``.``; files
    stored under such names are taken by the batch archive reader
    (:func:`roadwatch.sources.archive_files.read_archive_lines`).
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).select(F.col("value"), F.col("_metadata.file_path").alias("_file"),
                                    F.col("_metadata.file_block_start").alias("_block"))


def numbered_batch(batch: DataFrame, root: str) -> DataFrame:
    """``(path, line_no, line)`` for one micro-batch of
    :func:`archive_file_stream`; a file always arrives whole in one batch,
    so line numbers restart at 0 in each file."""
    tagged = batch.withColumn("_mono", F.monotonically_increasing_id())
    numbered = number_lines(tagged, "line_no", per_file=True)
    return numbered.select(relative_path("_file", root).alias("path"), "line_no", F.col("value").alias("line"))


def archive_ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                   exclude_pattern: str | None = None, available_now: bool = True,
                   root: str | None = None) -> StreamingQuery:
    """Parse archive lines as they arrive and upsert posts by ``post_id``.

    ``lines`` is a streaming DataFrame of ``(path, line_no, line)``, or the
    raw stream of :func:`archive_file_stream` when ``root`` is given.  Each
    micro-batch writes its posts, combined per ``post_id`` (first copy by
    path and line, number of copies), as one committed batch of the table's
    change log, and its broken lines to a quarantine table.  Readers merge
    the log by ``post_id``, so no micro-batch rewrites earlier data.  Lines
    whose path matches ``exclude_pattern`` (an older merged copy) are
    ignored.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if root is not None:
            batch = numbered_batch(batch, root)
        src = batch.where(~F.col("path").rlike(exclude_pattern)) if exclude_pattern else batch
        write_batch(ar.broken_lines(src), quarantine_dir, batch_id)
        posts = ar.flatten_posts(src).select(*ARCHIVE_COLUMNS)
        write_batch(ar.dedupe_posts(posts), table_dir, batch_id)

    return _writer(lines, checkpoint, available_now).foreachBatch(merge).start()


def read_archive_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested archive table: the change log merged by ``post_id``."""
    log = read_all_batches(spark, table_dir, ARCHIVE_TABLE_SCHEMA)
    others = [c for c in ARCHIVE_COLUMNS if c != "post_id"]
    return (log.groupBy("post_id")
            .agg(F.min_by(F.struct(*others), F.struct("path", "line_no")).alias("_f"),
                 F.sum("copies").alias("copies"))
            .select("post_id", *[F.col("_f").getField(c).alias(c) for c in others], "copies"))


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_all_batches(spark, quarantine_dir, QUARANTINE_SCHEMA).drop("batch").dropDuplicates(["path", "line_no"])


# -- hourly counts ----------------------------------------------------------

def hourly_post_counts(posts: DataFrame, out_dir: str, checkpoint: str, late_seconds: int = 3600,
                       available_now: bool = True) -> StreamingQuery:
    """Running counts per creation hour.

    The aggregation keeps its state in the checkpoint and emits changed
    hours in update mode; there is no watermark, because a late row must
    still update its hour.  Each batch of changed hours is written once
    under its batch id.
    """
    late = (F.unix_micros("collected_at") - F.unix_micros("created_at")) > late_seconds * 1_000_000
    counts = (posts.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("posts"),
                   F.count_if(F.col("geo").isNotNull() & (F.col("geo") != "")).alias("geotagged"),
                   F.count_if(late).alias("late")))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return _writer(counts, checkpoint, available_now).outputMode("update").foreachBatch(save).start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final count per hour: its row from the latest batch that
    updated it."""
    return (read_all_batches(spark, out_dir, HOURLY_SCHEMA).groupBy("hour")
            .agg(F.max_by(F.struct("posts", "geotagged", "late"), "batch").alias("_v"))
            .select("hour", "_v.posts", "_v.geotagged", "_v.late"))


# -- live scoring -----------------------------------------------------------

def _accident_reports(posts: DataFrame, model: NaiveBayesModel, vocabulary: Vocabulary, stop_words: list[str]) -> DataFrame:
    """The posts inside the New York box that the model takes for accident
    reports, with their position."""
    inside = ps.within_box(ps.located(posts))
    feats = with_features(with_clean_tokens(inside, stop_words), vocabulary)
    return feats.withColumn("prediction", model.predict("features")).where(F.col("prediction") == 1)


def incident_posts(posts: DataFrame, model: NaiveBayesModel, vocabulary: Vocabulary,
                   stop_words: list[str], out_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Score posts as they arrive and append located accident reports.

    Scoring is a stateless column expression of the post text, so the
    stream appends through Spark's file sink, whose commit log gives each
    input row exactly one output row across restarts.
    """
    found = _accident_reports(posts.select("post_id", "text", "geo"), model, vocabulary, stop_words).select("post_id", "lat", "lon")
    return (_writer(found, checkpoint, available_now).outputMode("append")
            .format("parquet").option("path", out_dir).start())


def read_incident_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LOCATED_SCHEMA).parquet(out_dir)


# -- confirmed reports --------------------------------------------------------

def confirmed_reports(posts: DataFrame, model: NaiveBayesModel, vocabulary: Vocabulary, stop_words: list[str],
                      out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise an alert for a post as soon as another account reports an accident
    at the same place and time.

    Each micro-batch adds its reports, what they confirm, and one alert for
    every post confirmed for the first time to three logs below ``out_dir``.
    Reports are kept, so posts collected days late still confirm earlier
    ones; only those created near the time of the new ones are read again.  A
    batch replayed after a stop finds what it wrote and adds nothing.
    """
    reports_dir, confirmed_dir, alerts_dir = (f"{out_dir.rstrip('/')}/{n}" for n in ("reports", "confirmations", "alerts"))

    def confirm(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = _accident_reports(batch.select("post_id", "user_id", "created_at", "collected_at", "text", "geo"),
                                  model, vocabulary, stop_words)
        write_batch(found.select("post_id", "user_id", "created_at", "collected_at", "lat", "lon").distinct(), reports_dir, batch_id)
        known = read_all_batches(spark, reports_dir, REPORT_SCHEMA)
        new = known.where(F.col("batch") == batch_id)
        moment = F.unix_micros("created_at")
        first, last = new.agg(F.min(moment) - SAME_MINUTES * MINUTE, F.max(moment) + SAME_MINUTES * MINUTE).first()
        near = known.where(F.col("created_at").between(*[F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last)]))
        write_batch(confirmations(new, near), confirmed_dir, batch_id)
        confirmed = read_all_batches(spark, confirmed_dir, CONFIRMATION_SCHEMA).where(F.col("batch") == batch_id)
        raised = read_all_batches(spark, alerts_dir, ALERT_SCHEMA).select("post_id")
        write_batch(confirmed.groupBy("post_id").agg(F.min("confirmed_at").alias("confirmed_at")).join(raised, "post_id", "left_anti"),
                    alerts_dir, batch_id)

    return _writer(posts, checkpoint, available_now).foreachBatch(confirm).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert as it was raised, with the ``batch`` that raised it."""
    return read_all_batches(spark, f"{out_dir.rstrip('/')}/alerts", ALERT_SCHEMA)


def read_confirmed_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Confirmed posts as known now: when the first confirmation was complete,
    and the number of accounts that confirm them."""
    log = read_all_batches(spark, f"{out_dir.rstrip('/')}/confirmations", CONFIRMATION_SCHEMA)
    accounts = log.groupBy("post_id", "account").agg(F.min("confirmed_at").alias("confirmed_at"))
    return accounts.groupBy("post_id").agg(F.min("confirmed_at").alias("confirmed_at"), F.count("*").alias("accounts"))
