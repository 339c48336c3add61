"""Streams stopped and restarted from their checkpoints give each input
row exactly once."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadwatch.operators.classifier import NaiveBayesModel
from roadwatch.operators.tokens import Vocabulary
from roadwatch.streaming import jobs
from roadwatch.streaming.versioned import read_all_batches, write_batch


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, name))


def _stream(spark, schema, folder):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_archive_ingest_upserts_once_across_restart(spark, scratch):
    landing, table, quarantine, ck = (os.path.join(scratch, n) for n in ("in", "table", "q", "ck"))
    schema = jobs.ARCHIVE_LINE_SCHEMA
    # Made-up archive lines for the test; one record is deliberately cut off.
    _land(spark, [("a/00/x.json", 0, '{"id": 1, "text": "a", "timestamp_ms": "0"}'),
                  ("a/00/x.json", 1, '{"id": 2, "te')], schema, landing, "b0")
    jobs.archive_ingest(_stream(spark, schema, landing), table, quarantine, ck).awaitTermination()
    _land(spark, [("a/01/y.json", 0, '{"id": 1, "text": "a", "timestamp_ms": "0"}'),
                  ("a/01/y.json", 1, '{"id": 3, "text": "c", "timestamp_ms": "0"}')], schema, landing, "b1")
    jobs.archive_ingest(_stream(spark, schema, landing), table, quarantine, ck).awaitTermination()
    jobs.archive_ingest(_stream(spark, schema, landing), table, quarantine, ck).awaitTermination()
    out = {r.post_id: (r.path, r.copies) for r in jobs.read_archive_table(spark, table).collect()}
    assert out == {1: ("a/00/x.json", 2), 3: ("a/01/y.json", 1)}
    assert [(r.path, r.line_no) for r in jobs.read_quarantine(spark, quarantine).collect()] == [("a/00/x.json", 1)]


def test_hourly_counts_accept_late_rows(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    schema = "post_id bigint, created_at timestamp, collected_at timestamp, geo string"
    cast = "post_id bigint, created_at string, collected_at string, geo string"

    def land(rows, name):
        df = spark.createDataFrame(rows, cast).select(
            "post_id", F.col("created_at").cast("timestamp"), F.col("collected_at").cast("timestamp"), "geo")
        df.write.parquet(os.path.join(landing, name))
    land([(1, "2015-01-01 10:05:00", "2015-01-01 10:06:00", "g"), (2, "2015-01-01 11:00:00", "2015-01-01 11:00:01", "")], "b0")
    jobs.hourly_post_counts(_stream(spark, schema, landing), out, ck).awaitTermination()
    land([(3, "2015-01-01 10:30:00", "2015-01-03 00:00:00", None)], "b1")
    jobs.hourly_post_counts(_stream(spark, schema, landing), out, ck).awaitTermination()
    got = {r.hour.hour: (r.posts, r.geotagged, r.late) for r in jobs.read_hourly_counts(spark, out).collect()}
    assert got == {10: (2, 1, 1), 11: (1, 0, 0)}


def test_incident_stream_appends_each_row_once(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    model = NaiveBayesModel((0, 1), (0.5, 0.5), ((0.1,), (0.9,)), ((0.09, ), (0.09,)))
    vocab = Vocabulary(("crash",), (True,))
    schema = "post_id bigint, text string, geo string"
    # Made-up posts for the test.
    rows = [(1, "crash here", "{'coordinates': [40.7, -73.9]}"), (2, "quiet", "{'coordinates': [40.7, -73.9]}"),
            (3, "crash far", "{'coordinates': [51.5, -0.1]}")]
    _land(spark, rows[:2], schema, landing, "b0")
    jobs.incident_posts(_stream(spark, schema, landing), model, vocab, [], out, ck).awaitTermination()
    _land(spark, rows[2:] + [(1, "crash here", "{'coordinates': [40.7, -73.9]}")], schema, landing, "b1")
    jobs.incident_posts(_stream(spark, schema, landing), model, vocab, [], out, ck).awaitTermination()
    jobs.incident_posts(_stream(spark, schema, landing), model, vocab, [], out, ck).awaitTermination()
    assert sorted(r.post_id for r in jobs.read_incident_posts(spark, out).collect()) == [1, 1]


def test_archive_ingest_from_raw_files_across_restart(spark, scratch):
    root, table, quarantine, ck = (os.path.join(scratch, n) for n in ("in", "table", "q", "ck"))
    os.makedirs(os.path.join(root, "2017/07/01/00"))
    # Made-up archive files for the test; "broken" is a deliberately bad line.
    with open(os.path.join(root, "2017/07/01/00/a.json"), "w") as f:
        f.write('{"id": 1, "text": "a", "timestamp_ms": "0"}\nbroken\n')
    jobs.archive_ingest(jobs.archive_file_stream(spark, root), table, quarantine, ck, root=root).awaitTermination()
    os.makedirs(os.path.join(root, "2017/07/01/01"))
    with open(os.path.join(root, "2017/07/01/01/b.json"), "w") as f:
        f.write('{"id": 2, "text": "b", "timestamp_ms": "0"}\n\n{"id": 1, "text": "a", "timestamp_ms": "0"}\n')
    jobs.archive_ingest(jobs.archive_file_stream(spark, root), table, quarantine, ck, root=root).awaitTermination()
    jobs.archive_ingest(jobs.archive_file_stream(spark, root), table, quarantine, ck, root=root).awaitTermination()
    out = {r.post_id: (r.path, r.line_no, r.copies) for r in jobs.read_archive_table(spark, table).collect()}
    assert out == {1: ("2017/07/01/00/a.json", 0, 2), 2: ("2017/07/01/01/b.json", 0, 1)}
    assert [(r.path, r.line_no) for r in jobs.read_quarantine(spark, quarantine).collect()] == [("2017/07/01/00/a.json", 1)]


def test_batches_land_once_and_are_read_in_one_scan(spark, scratch):
    for n in (0, 1, 2, 10, 2):  # batch 2 is replayed
        written = write_batch(spark.createDataFrame([(n,)], "v bigint"), scratch, n)
    assert not written
    os.makedirs(os.path.join(scratch, "batch=11", "run=stopped"))  # a run that was never committed
    rows = read_all_batches(spark, scratch, "v bigint")
    assert sorted((r.v, r.batch) for r in rows.collect()) == [(0, 0), (1, 1), (2, 2), (10, 10)]
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_second_accounts_confirm_reports_once(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    schema = "post_id bigint, user_id bigint, created_at timestamp, collected_at timestamp, text string, geo string"
    # A model made up for the test: any post with the word "crash" is a report.
    model = NaiveBayesModel((0, 1), (0.5, 0.5), ((0.1,), (0.9,)), ((0.09,), (0.09,)))
    noon = datetime(2015, 1, 5, 12)

    def post(post_id, user, minute, day, lat=40.7, text="crash"):
        geo = f"{{'type': 'Point', 'coordinates': [{lat}, -74.0]}}"
        return post_id, user, noon + timedelta(minutes=minute), noon + timedelta(days=day), text, geo
    arrivals = [[post(1, 10, 0, 1), post(2, 10, 5, 1), post(3, 11, 5, 1, text="tea"), post(4, 12, 31, 1), post(5, 13, 0, 1, lat=40.71)],
                [post(6, 14, 30, 2), post(6, 14, 30, 2), post(1, 10, 0, 2)], [post(7, 15, -30, 9)]]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        for _ in range(2):  # the second run finds nothing new
            jobs.confirmed_reports(_stream(spark, schema, landing), model, Vocabulary(("crash",), (True,)), [], out, ck).awaitTermination()
    found = {r.post_id: ((r.confirmed_at - noon).days, r.accounts) for r in jobs.read_confirmed_reports(spark, out).collect()}
    # 2 and 4 are 26 minutes apart, 1 and 4 are 31; 7 came days late and reaches only 1.
    assert found == {1: (2, 2), 2: (1, 2), 4: (1, 2), 6: (2, 2), 7: (9, 1)}
    assert sorted((r.post_id, r.batch) for r in jobs.read_alerts(spark, out).collect()) == [(1, 1), (2, 0), (4, 0), (6, 1), (7, 2)]
