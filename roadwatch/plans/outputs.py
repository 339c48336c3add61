"""Jobs that write their results.

Each writer puts its output in a new committed run folder under the folder
it is given (see :mod:`roadwatch.sources.commit`), so reruns never delete
earlier output and a stopped run is never read.  Every writer returns the
run folder it committed, and some also return counts worth reporting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession, functions as F

from roadwatch import tables
from roadwatch.operators import accidents as acc
from roadwatch.operators import archive as ar
from roadwatch.operators import labels as lb
from roadwatch.operators import posts as ps
from roadwatch.operators.ranking import with_row_index
from roadwatch.plans import accident_jobs, archive_jobs, post_jobs, text_jobs
from roadwatch.sources.commit import new_run_path
from roadwatch.sources.lines import append_corpus
from roadwatch.sources.tables_csv import (write_coordinates, write_csv, write_ranked_places, write_labels,
                                          write_map_points)


def _parquet(df, out_dir: str) -> str:
    run = new_run_path(out_dir)
    df.write.parquet(run)
    return run


@dataclass(frozen=True)
class IngestReport:
    table: str
    quarantine: str


def write_ingested_accidents(spark: SparkSession, tables_dir: str, out_dir: str,
                             quarantine_dir: str) -> IngestReport:
    """The typed accident table (every row, every source column) and, apart,
    the rows without a usable position or casualty count."""
    typed = acc.typed_accidents(tables.load(spark, tables_dir, tables.ACCIDENTS))
    bad = typed.where(~F.col("valid_position") | F.col("casualties").isNull())
    return IngestReport(_parquet(typed, out_dir), _parquet(bad, quarantine_dir))


def write_ingested_posts(spark: SparkSession, tables_dir: str, out_dir: str,
                         quarantine_dir: str) -> IngestReport:
    """Geotagged posts with parsed coordinates, and apart the geotagged
    posts whose geo text does not parse into a point."""
    posts = ps.with_point(ps.geotagged(tables.load(spark, tables_dir, tables.POSTS)))
    return IngestReport(_parquet(posts.where(F.col("parsed")), out_dir),
                        _parquet(posts.where(~F.col("parsed")), quarantine_dir))


@dataclass(frozen=True)
class LabelReport:
    labels: str
    conflicts: int


def write_hand_labels(spark: SparkSession, tables_dir: str, out_dir: str) -> LabelReport:
    """Agreed hand labels per document, and how many documents carry
    labels that disagree (those are left out)."""
    raw = tables.load(spark, tables_dir, tables.CORPUS_LABELS)
    run = _parquet(lb.agreed_labels(raw), out_dir)
    return LabelReport(run, lb.conflicting_labels(raw).count())


def write_deduplicated_accidents(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The accident table with one row per accident reference, all columns
    of the first occurrence kept, plus ``copies``."""
    return _parquet(acc.dedupe_accidents(tables.load(spark, tables_dir, tables.ACCIDENTS)), out_dir)


def write_ranked_place_file(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Ranked places as a headed CSV."""
    return write_ranked_places(accident_jobs.ranked_places(spark, tables_dir), out_dir)


@dataclass(frozen=True)
class DeletionReport:
    table: str
    withdrawn: int


def write_cleaned_archive(spark: SparkSession, tables_dir: str, out_dir: str) -> DeletionReport:
    """Archived posts without the withdrawn ones, and how many archived
    posts the deletion notices withdrew."""
    deduped = archive_jobs.dedupe_archive_posts(spark, tables_dir)
    withdrawn = ar.withdrawn_ids(tables.load(spark, tables_dir, tables.ARCHIVE_LINES))
    kept = ar.apply_deletions(deduped, withdrawn)
    run = _parquet(kept, out_dir)
    removed = deduped.join(withdrawn, "post_id", "left_semi").count()
    return DeletionReport(run, removed)


@dataclass(frozen=True)
class ArchiveCsvReport:
    posts: str
    quarantine: str


def write_archive_csv(spark: SparkSession, tables_dir: str, out_dir: str,
                      quarantine_dir: str) -> ArchiveCsvReport:
    """Flattened archive posts as CSV (hashtags as JSON text) and the lines
    that are not valid JSON records, apart."""
    lines = tables.load(spark, tables_dir, tables.ARCHIVE_LINES)
    posts = ar.to_csv_columns(ar.flatten_posts(lines))
    return ArchiveCsvReport(write_csv(posts, out_dir), _parquet(ar.broken_lines(lines), quarantine_dir))


def append_day_search(spark: SparkSession, tables_dir: str, corpus_dir: str,
                      since: str = "2014-12-30 00:00:00", until: str = "2014-12-31 00:00:00") -> str:
    """Append one day of posts (their latest copies, commas removed) to a
    corpus folder, one line per post in creation order, without rewriting
    the corpus files already there."""
    found = post_jobs.search(tables.load(spark, tables_dir, tables.POSTS), since, until, None, None)
    # A range-partitioned sort writes one part file per range, and part
    # files are named by partition index, so path order is creation order.
    ordered = found.orderBy("created_at", "post_id").select("text")
    return append_corpus(ordered, corpus_dir)


def write_keyword_labels(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Keyword labels as a headed CSV ``doc_id,b``."""
    return write_labels(text_jobs.label_corpus(spark, tables_dir), out_dir)


@dataclass(frozen=True)
class TrainingReport:
    model: str
    accuracy: str


def save_incident_model(spark: SparkSession, tables_dir: str, model_dir: str,
                        accuracy_dir: str, keyword_rule: bool = False) -> TrainingReport:
    """Fit the incident classifier, save it for the scoring jobs, and write
    its holdout accuracy."""
    trained = text_jobs.train_classifier(spark, tables_dir, keyword_rule=keyword_rule)
    model_run = trained.model.save(spark, model_dir)
    accuracy_run = _parquet(text_jobs.accuracy_row(trained), accuracy_dir)
    trained.release()
    return TrainingReport(model_run, accuracy_run)


def write_located_coordinates(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Coordinates of located accident posts as a headed CSV with a 0-based
    index column."""
    found = text_jobs.locate_incident_posts(spark, tables_dir)
    return write_coordinates(with_row_index(found, ["post_id", "lat", "lon"], "index"), out_dir)


def write_incident_map_points(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Located accident posts as map points ``sno,place,lat,lon``."""
    return write_map_points(text_jobs.incident_post_map_points(spark, tables_dir), out_dir)
