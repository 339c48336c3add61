"""Raw files imported as tables, over rows made up for the test."""

import os
from datetime import date, datetime

import pytest

from roadwatch.plans import accident_jobs
from roadwatch.sources import raw_files as raw
from roadwatch.sources.lines import write_lines

TEXTS = ["a,b", 'say "hi"', '"', "tab\there", "two\nlines", "cr\r\nlf\rend", "  spaces  ", "", None, "Ünïcödé 🎉 語", "back\\slash", "\\N", "null",
         "'", "#no comment", ",", "\n", '""', "end,"]


def test_texts_survive_both_separators(spark, scratch):
    rows = [(i, t, [t, "x"] if i % 2 else None, datetime(2015, 1, 5, 12, 0, 0, i), 1.1 * i, date(2015, 1, 5)) for i, t in enumerate(TEXTS)]
    columns = [("n", "bigint"), ("text", "string"), ("list", "array<string>"), ("at", "timestamp"), ("x", "double"), ("day", "date")]
    table = spark.createDataFrame(rows + rows[:3], ", ".join(f"{n} {t}" for n, t in columns))
    for separator, header in ((",", True), ("\t", False)):
        path = os.path.join(scratch, str(header))
        raw.write_delimited(table.repartition(3), path, separator, header)
        back, rejected = raw.read_delimited(spark, raw.DelimitedFile(path, columns, separator, header))
        assert back.schema.simpleString() == table.schema.simpleString()
        assert sorted(map(str, back.collect())) == sorted(map(str, table.collect())) and rejected.count() == 0


def test_repeated_headers_are_dropped_and_misfits_set_aside(spark, scratch):
    path = os.path.join(scratch, "labels.csv")
    with open(path, "w") as out:
        out.write("doc_id,b\n1,0\ndoc_id,b\n2,x\n3\n4,1,9\n5,\n")
    rows, rejected = raw.read_delimited(spark, raw.label_file(path))
    assert sorted(map(tuple, rows.collect())) == [(1, 0), (5, None)]
    assert sorted(r.line for r in rejected.collect()) == ["2,x", "3", "4,1,9"]


def test_place_lists_of_any_width(spark, scratch):
    path = os.path.join(scratch, "places.txt")
    with open(path, "w") as out:
        out.write("x\t7\tLeeds\t\t53.8\t-1.5\tmore\n")
    rows, _ = raw.read_delimited(spark, raw.place_list(path, {"place_id": 1, "name": 2, "latitude": 4, "longitude": 5}, width=7))
    row = rows.first()
    assert (row.place_id, row.name, row.latitude, row.longitude, row.city) == (7, "Leeds", 53.8, -1.5, None)


def test_jobs_run_on_imported_tables(spark, sf0001, scratch):
    files, out = {}, os.path.join(scratch, "out")
    for name, kind in (("accidents", raw.accident_file), ("gazetteer", raw.place_list)):
        path = os.path.join(scratch, name)
        columns = [c for c, _ in kind("").columns]
        raw.write_delimited(spark.read.parquet(f"{sf0001}/{name}.parquet").select(columns), path, kind("").separator, kind("").header)
        files[name] = kind(path)
    write_lines(spark.createDataFrame([("one",), ("",)], "text string"), os.path.join(scratch, "corpus"), files=1)
    files["corpus"] = raw.TextLines(os.path.join(scratch, "corpus"))
    with pytest.raises(FileNotFoundError):
        raw.latest_import(spark, out)
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in raw.import_tables(spark, files, out).collect()}
    assert report["corpus", "text"] == (2, 2, 3) and report["corpus", "doc_id"] == (2, 2, None)
    expected = sorted(map(str, accident_jobs.ranked_places(spark, sf0001).collect()))
    assert sorted(map(str, accident_jobs.ranked_places(spark, raw.latest_import(spark, out)).collect())) == expected
    first = raw.latest_import(spark, out)
    raw.import_tables(spark, files, out)
    assert raw.latest_import(spark, out) != first
