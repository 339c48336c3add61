"""Writer jobs: committed runs that read back to what was computed."""

import json
import os

from pyspark.sql import functions as F

from roadwatch import __main__ as cli
from roadwatch import tables
from roadwatch.operators.classifier import NaiveBayesModel
from roadwatch.plans import archive_jobs, outputs, text_jobs
from roadwatch.sources.commit import latest_committed
from roadwatch.sources.tables_csv import read_csv


def test_ingest_writes_table_and_quarantine(spark, sf0001, scratch):
    report = outputs.write_ingested_accidents(spark, sf0001, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    table = spark.read.parquet(report.table)
    quarantine = spark.read.parquet(report.quarantine)
    raw = spark.read.parquet(os.path.join(sf0001, "accidents.parquet"))
    assert table.count() == raw.count()
    assert quarantine.count() == table.where(~F.col("valid_position") | F.col("casualties").isNull()).count()
    assert set(raw.columns) <= set(table.columns)


def test_cleaned_archive_reports_withdrawn_posts(spark, sf0001, scratch):
    report = outputs.write_cleaned_archive(spark, sf0001, scratch)
    kept = spark.read.parquet(report.table).count()
    assert kept == archive_jobs.apply_archive_deletions(spark, sf0001).count()
    assert kept + report.withdrawn == archive_jobs.dedupe_archive_posts(spark, sf0001).count()


def test_archive_csv_keeps_nested_fields_as_json(spark, sf0001, scratch):
    report = outputs.write_archive_csv(spark, sf0001, os.path.join(scratch, "p"), os.path.join(scratch, "q"))
    back = read_csv(spark, report.posts, "path string, line_no bigint, post_id bigint, created_at timestamp, "
                                         "user_id bigint, screen_name string, text string, lang string, "
                                         "lat double, lon double, hashtags string")
    flat = archive_jobs.archive_to_post_table(spark, sf0001)
    assert back.count() == flat.count()
    want = {(r.path, r.line_no): list(r.hashtags) for r in flat.collect()}
    got = {(r.path, r.line_no): json.loads(r.hashtags) for r in back.collect()}
    assert got == want
    assert spark.read.parquet(report.quarantine).count() == \
        archive_jobs.archive_line_quality(spark, sf0001).where("kind = 'broken'").agg(F.sum("lines")).first()[0]


def test_saved_model_loads_back_and_accuracy_is_written(spark, sf0001, scratch):
    report = outputs.save_incident_model(spark, sf0001, os.path.join(scratch, "m"), os.path.join(scratch, "a"))
    loaded = NaiveBayesModel.load(spark, os.path.join(scratch, "m"))
    assert loaded == text_jobs.train_classifier(spark, sf0001).model
    fresh = text_jobs.classify_posts(spark, sf0001)
    saved = text_jobs.classify_posts(spark, sf0001, os.path.join(scratch, "m"))
    assert saved.exceptAll(fresh).isEmpty() and fresh.exceptAll(saved).isEmpty()
    cli.main(["run", "incident_posts_per_day", "--tables", sf0001, "--out", os.path.join(scratch, "days"),
              "--model", os.path.join(scratch, "m")])
    days = spark.read.parquet(latest_committed(spark, os.path.join(scratch, "days")))
    assert sorted(days.collect()) == sorted(text_jobs.incident_posts_per_day(spark, sf0001).collect())
    row = spark.read.parquet(report.accuracy).first()
    assert row.test_rows > 0 and 0 <= row.accuracy <= 100


def test_coordinates_and_map_points_files(spark, sf0001, scratch):
    coords = outputs.write_located_coordinates(spark, sf0001, os.path.join(scratch, "c"))
    back = read_csv(spark, coords, "index bigint, post_id bigint, lat double, lon double")
    n = text_jobs.locate_incident_posts(spark, sf0001).count()
    assert sorted(r["index"] for r in back.collect()) == list(range(n))
    points = outputs.write_incident_map_points(spark, sf0001, os.path.join(scratch, "p"))
    header = spark.read.text(points).first()[0]
    assert header == "sno,place,lat,lon"


def test_labels_rerun_replaces(spark, sf0001, scratch):
    outputs.write_keyword_labels(spark, sf0001, scratch)
    second = outputs.write_keyword_labels(spark, sf0001, scratch)
    assert latest_committed(spark, scratch).endswith(os.path.basename(second))
    back = read_csv(spark, latest_committed(spark, scratch), "doc_id bigint, b int")
    assert back.count() == back.select("doc_id").distinct().count() == \
        spark.read.parquet(os.path.join(sf0001, "corpus.parquet")).count()


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    assert "ranked_places" in cli.jobs() and "train_classifier" not in cli.jobs()
    cli.main(["run", "accident_table_shape", "--tables", sf0001, "--out", scratch])
    run = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(run).first().columns == 18


def test_posts_with_unparsed_geo_are_quarantined(spark, sf0001, scratch):
    report = outputs.write_ingested_posts(spark, sf0001, os.path.join(scratch, "p"), os.path.join(scratch, "q"))
    good, bad = spark.read.parquet(report.table), spark.read.parquet(report.quarantine)
    assert good.where(~F.col("parsed")).count() == 0 and bad.where(F.col("parsed")).count() == 0
    assert good.count() + bad.count() == tables.load(spark, sf0001, "posts").where(
        F.col("geo").isNotNull() & (F.col("geo") != "")).count()


def test_hand_labels_report_conflicts(spark, scratch):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 1), (3, None)], "doc_id bigint, b int")
    path = os.path.join(scratch, "tables")
    labels.write.parquet(os.path.join(path, "corpus_labels.parquet"))
    report = outputs.write_hand_labels(spark, path, os.path.join(scratch, "out"))
    assert report.conflicts == 1
    assert [(r.doc_id, r.label, r.copies) for r in spark.read.parquet(report.labels).collect()] == [(2, 1, 2)]


def test_day_search_appends_after_the_corpus(spark, sf0001, scratch):
    from roadwatch.plans import post_jobs
    from roadwatch.sources import lines as ln
    ln.write_lines(spark.createDataFrame([("existing line",)], "text string"), scratch, files=1)
    outputs.append_day_search(spark, sf0001, scratch)
    back = ln.read_corpus(spark, scratch).orderBy("doc_id").collect()
    found = post_jobs.search_posts(spark, sf0001).orderBy("created_at", "post_id").collect()
    lines = [p for r in found for p in r.text.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    assert back[0].text == "existing line"
    assert [r.text for r in back[1:]] == lines
