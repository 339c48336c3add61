"""Readers and writers: round trips, repeated headers, reruns."""

import bz2
import os

from pyspark.sql import functions as F
from roadwatch.sources import lines as ln
from roadwatch.sources import tables_csv as tc
from roadwatch.sources.commit import committed_runs, latest_committed


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if path.endswith(".bz2"):
        with bz2.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, mode, encoding="utf-8") as f:
            f.write(text)


def test_accident_csv_drops_repeated_headers(spark, scratch):
    header = ",".join(n for n, _ in tc.ACCIDENT_COLUMNS)
    row = "0,A1,1,2,-0.12, 51.5 ,1,3,2,2,01/01/2005,7,07:00,1,1,30,1,1,E1"
    row2 = "1,A2,,,NULL,,1,3,2,x,2005-01-02,1,,1,1,30,1,1,E2"
    _write(os.path.join(scratch, "a.csv"), "\n".join([header, row, header, row2]) + "\n")
    df = tc.read_accidents_csv(spark, os.path.join(scratch, "a.csv"),
                               header=[n for n, _ in tc.ACCIDENT_COLUMNS])
    rows = df.orderBy("row_index").collect()
    assert [r.accident_index for r in rows] == ["A1", "A2"]
    assert rows[0].latitude == " 51.5 " and rows[1].number_of_casualties == "x"


def test_post_csv_keeps_commas_quotes_and_line_breaks(spark, scratch):
    header = ",".join(n for n, _ in tc.POST_COLUMNS)
    # Made-up post for the test.
    text = '"Crash on A1, ""bad"" one\nstay away"'
    row = f"7,2015-01-01 00:00:00,2015-01-01 00:01:00,3,who,en,web,,0,0,,{text},"
    _write(os.path.join(scratch, "p.csv"), "\n".join([header, row]) + "\n")
    df = tc.read_posts_csv(spark, os.path.join(scratch, "p.csv"), header=[n for n, _ in tc.POST_COLUMNS])
    rows = df.collect()
    assert len(rows) == 1 and rows[0].text == 'Crash on A1, "bad" one\nstay away'


def test_labels_round_trip_and_rerun_replaces(spark, scratch):
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, label int")
    first = tc.write_labels(labels, scratch)
    second = tc.write_labels(labels.withColumn("label", 1 - F.col("label")), scratch)
    assert latest_committed(spark, scratch).endswith(second.rsplit("/", 1)[-1])
    assert len(committed_runs(spark, scratch)) == 2 and first != second
    back = tc.read_labels_csv(spark, latest_committed(spark, scratch)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.b) for r in back] == [(0, 0), (1, 1)]


def test_uncommitted_run_is_invisible(spark, scratch):
    os.makedirs(os.path.join(scratch, "run-99999999999999999-dead"))
    assert latest_committed(spark, scratch) is None


def test_gazetteer_tsv_round_trip_skips_bad_lines(spark, scratch):
    schema = ", ".join(f"{n} {t}" for n, t in tc.GAZETTEER_FIELDS) + ", line_no bigint"
    rows = [(1, "St Mary's, Upper", "St Marys Upper", None, 51.5, -0.1, "P", "PPL", "GB", "ENG", 0, None,
             "Europe/London", None, "Sub", None, 0),
            (2, "Llanfair Pwllgwyngyll", "Llanfair", "A,B", 53.2, -4.2, "P", "PPL", "GB", "WLS", 3000, 12,
             "Europe/London", None, None, "City", 1)]
    df = spark.createDataFrame(rows, schema)
    run = tc.write_gazetteer_tsv(df, scratch)
    with open(os.path.join(run.replace("file:", ""), "extra.txt"), "w") as f:
        f.write("too\tfew\n")
    back = tc.read_gazetteer_tsv(spark, run).orderBy("line_no").collect()
    assert [(r.place_id, r.name, r.latitude, r.city) for r in back] == [
        (1, "St Mary's, Upper", 51.5, None), (2, "Llanfair Pwllgwyngyll", 53.2, "City")]


def test_corpus_lines_are_numbered_in_file_order(spark, scratch):
    texts = [f"line {i}" for i in range(2500)]
    for k in range(3):
        _write(os.path.join(scratch, f"part-{k}.txt"), "\n".join(texts[k * 1000:(k + 1) * 1000]) + "\n")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        out = ln.read_corpus(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    assert sorted((r.doc_id, r.text) for r in out) == list(enumerate(texts))


def test_appended_lines_follow_files_of_any_name(spark, scratch):
    _write(os.path.join(scratch, "d5.csv"), "old a\nold b\n")
    for text in ("new a", "new b"):
        ln.append_corpus(spark.createDataFrame([(text,)], "text string"), scratch)
    out = ln.read_corpus(spark, scratch).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in out] == list(enumerate(["old a", "old b", "new a", "new b"]))


def test_append_corpus_adds_comma_free_lines_after_existing_ones(spark, scratch):
    ln.write_lines(spark.createDataFrame([("first",)], "text string"), scratch, files=1)
    ln.append_corpus(spark.createDataFrame([("a, b",)], "text string"), scratch)
    out = ln.read_corpus(spark, scratch).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in out] == [(0, "first"), (1, "a b")]


def _archive(root):
    # Made-up archive lines for the test; one record is deliberately cut off.
    _write(os.path.join(root, "stream/2017/07/01/00/00_000.json"), '{"id": 1, "text": "a"}\n\n{"id": 2, "te\n')
    _write(os.path.join(root, "stream/2017/07/01/00/_01_000.json"), '{"id": 3, "text": "b"}\n')
    _write(os.path.join(root, "stream/2017/07/01/01/02_000.json.bz2"), '{"id": 4, "text": "c"}\n{"id": 1, "text": "a"}\n')
    _write(os.path.join(root, "stream/2017/07/01/final.json"), '{"id": 1, "text": "a"}\n')


def test_post_fields_by_position(spark, scratch):
    header = ",".join(f"c{i}" for i in range(26))
    # Made-up wide post rows for the test.
    row = ",".join(["x"] * 24 + ['"Crash, lane closed"', "\"{'coordinates': [40.7, -73.9]}\""])
    _write(os.path.join(scratch, "posts.csv"), "\n".join([header, row, header, row]) + "\n")
    out = tc.read_post_fields(spark, os.path.join(scratch, "posts.csv")).collect()
    assert [(r.text, r.geo) for r in out] == [("Crash, lane closed", "{'coordinates': [40.7, -73.9]}")] * 2


def test_repeated_header_rows_are_dropped_without_naming_them(spark, scratch):
    import os
    from roadwatch.sources.tables_csv import ACCIDENT_COLUMNS, read_accidents_csv
    names = ["", *[n.title() for n, _ in ACCIDENT_COLUMNS[1:]]]
    row = ["0", "A1", *["1"] * (len(names) - 2)]
    path = os.path.join(scratch, "accidents.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(",".join(r) for r in (names, row, names, row)) + "\n")
    assert [r.accident_index for r in read_accidents_csv(spark, path).collect()] == ["A1", "A1"]


def test_written_text_keeps_its_outer_spaces(spark, scratch):
    from roadwatch.sources.tables_csv import read_csv, write_csv
    df = spark.createDataFrame([(1, "  two spaces ")], "id bigint, text string")
    assert read_csv(spark, write_csv(df, scratch), "id bigint, text string").first().text == "  two spaces "


def test_geo_with_one_number_has_no_position(spark):
    from pyspark.sql import functions as F
    from roadwatch.functions.geo import parse_geo
    row = spark.sql("select \"{'coordinates': [40.7, None]}\" as geo").select(parse_geo(F.col("geo")).alias("p")).first()
    assert (row.p.lat, row.p.lon) == (None, None)
