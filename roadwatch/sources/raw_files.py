"""Importing raw files into the typed tables that the jobs read.

Delimited files quote fields that need it and double quotes inside them.  An
empty field is null and a quoted empty field is an empty text, so a table
written by :func:`write_delimited` comes back unchanged, line breaks and outer
spaces included.  Lists are written as JSON.

An import writes a new run folder and commits it when every table is in place;
:func:`latest_import` names the newest complete one, so a rerun replaces the
tables for all jobs at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadwatch.sources.commit import latest_committed, new_run_path
from roadwatch.sources.lines import read_corpus
from roadwatch.sources.tables_csv import ACCIDENT_COLUMNS, GAZETTEER_FIELDS, POST_COLUMNS, drop_header_rows
from roadwatch.tables import table_path

COLLISION_COLUMNS = [
    ("collision_id", "bigint"), ("crash_date", "date"), ("crash_time", "string"), ("borough", "string"),
    ("latitude", "double"), ("longitude", "double"), ("on_street_name", "string"), ("cross_street_name", "string"),
    ("persons_injured", "int"), ("persons_killed", "int"), ("contributing_factor", "string"),
    ("vehicle_types", "array<string>"),
]
LABEL_COLUMNS = [("doc_id", "bigint"), ("b", "int")]
PLACE_COLUMNS = [GAZETTEER_FIELDS[0], ("line_no", "bigint"), *GAZETTEER_FIELDS[1:]]
# Stands for an empty field while a file is read; no text holds it.
NOTHING = "\0nothing\0"


@dataclass(frozen=True)
class DelimitedFile:
    """Where a delimited file lies and how to read it.

    ``columns`` are the names and types of the table.  ``positions`` gives the
    0-based field of each column where they are not the first fields in order,
    and ``width`` the number of fields of a line where it has more.  With
    ``header`` the first line, and every later line equal to it, is no row.
    """
    path: str
    columns: Sequence[tuple[str, str]]
    separator: str = ","
    header: bool = True
    positions: Mapping[str, int] | None = None
    width: int | None = None


@dataclass(frozen=True)
class TextLines:
    """A plain text file with one document per line, numbered from 0."""
    path: str


def accident_file(path: str) -> DelimitedFile:
    return DelimitedFile(path, ACCIDENT_COLUMNS)


def post_file(path: str) -> DelimitedFile:
    return DelimitedFile(path, POST_COLUMNS)


def collision_file(path: str) -> DelimitedFile:
    return DelimitedFile(path, COLLISION_COLUMNS)


def label_file(path: str) -> DelimitedFile:
    return DelimitedFile(path, LABEL_COLUMNS)


def place_list(path: str, positions: Mapping[str, int] | None = None, width: int | None = None) -> DelimitedFile:
    """A tab-separated place list without header.  Columns that ``positions``
    leaves out are null."""
    return DelimitedFile(path, PLACE_COLUMNS, "\t", False, positions, width)


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    return F.from_json(text, kind) if kind.startswith("array") else text.try_cast(kind)


def read_delimited(spark: SparkSession, file: DelimitedFile) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a file, and the lines set aside (``line``) because they
    have another number of fields or a value that does not fit its type."""
    positions = file.positions or {name: i for i, (name, _) in enumerate(file.columns)}
    fields = [f"_{i}" for i in range(file.width or max(positions.values()) + 1)]
    raw = (spark.read.schema(", ".join(f"{f} string" for f in [*fields, "_line"]))
           .options(sep=file.separator, quote='"', escape='"', lineSep="\n", nullValue=NOTHING, emptyValue="",
                    mode="PERMISSIVE", columnNameOfCorruptRecord="_line", multiLine=True, enforceSchema=True)
           .csv(file.path))
    if file.header and (first := raw.first()):
        raw = drop_header_rows(raw, list(first))
    own = {name: (F.col(fields[positions[name]]) if name in positions else F.lit(None).cast("string"), kind)
           for name, kind in file.columns}
    misfit = reduce(lambda a, b: a | b, [text.isNotNull() & _typed(text, kind).isNull() for text, kind in own.values()],
                    F.col("_line").isNotNull())
    kept = raw.where(~misfit).select(*[_typed(text, kind).alias(name) for name, (text, kind) in own.items()])
    return kept, raw.where(misfit).select(F.coalesce("_line", F.to_csv(F.struct(*fields), {"sep": file.separator})).alias("line"))


def write_delimited(df: DataFrame, path: str, separator: str = ",", header: bool = True) -> None:
    """Write a table so that :func:`read_delimited` gives it back."""
    text = [(F.to_json(c) if kind.startswith("array") else F.col(c).cast("string")).alias(c) for c, kind in df.dtypes]
    df.select(*text).write.options(
        sep=separator, header=header, quote='"', escape='"', quoteAll=False, lineSep="\n", nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def table_report(table: DataFrame, name: str) -> DataFrame:
    """Per column of a table: its rows, its values, and the characters of its
    texts (null for other types)."""
    kinds = dict(table.dtypes)
    characters = {c: F.coalesce(F.sum(F.char_length(c)), F.lit(0)) if kind == "string" else F.lit(None).cast("bigint")
                  for c, kind in kinds.items()}
    counted = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.count(c).alias("filled"), characters[c].alias("characters")) for c in kinds]).alias("columns"))
    return counted.select("rows", F.inline("columns")).select(
        F.lit(name).alias("table_name"), "column_name", F.col("rows").alias("row_count"), "filled", "characters")


def import_tables(spark: SparkSession, files: Mapping[str, DelimitedFile | TextLines], out_dir: str) -> DataFrame:
    """Import raw files as the tables they are named for, and report what
    arrived.

    Lines set aside are kept in the run's ``rejected`` folder, a table for each
    file.
    """
    run = new_run_path(out_dir)
    reports = []
    for name, file in files.items():
        if isinstance(file, TextLines):
            rows = read_corpus(spark, file.path)
        else:
            rows, rejected = read_delimited(spark, file)
            rejected.write.parquet(f"{run}/rejected/{name}.parquet")
        rows.write.parquet(table_path(run, name))
        reports.append(table_report(spark.read.parquet(table_path(run, name)), name))
    # The report goes into the run folder itself, whose marker commits the run.
    report = reduce(DataFrame.union, reports)
    report.write.mode("append").parquet(run)
    return spark.read.schema(report.schema).parquet(f"{run}/part-*")


def latest_import(spark: SparkSession, out_dir: str) -> str:
    """The table folder of the newest complete import, for the jobs to read."""
    run = latest_committed(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no complete import under {out_dir}")
    return run
