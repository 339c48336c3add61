"""Line-based text files: file-order numbering, corpus files and appends.

Keyless files carry meaning in their line order.  Lines are numbered
without a global sort: every input split is tagged at the scan with its
file path and block start, and each row with a monotonically increasing id
(increasing within a split).  One row per split gives each split its
starting offset, which is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadwatch.operators.sizing import broadcast_if_small
from roadwatch.sources.commit import new_run_path


# Appended batches come after every other file, whatever the others are called.
APPENDED = r"/batch-\d{17}-[0-9a-f]{8}/[^/]+$"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files (folders are read recursively, so appended batch
    folders are included) as ``value``, decoded as UTF-8 with undecodable
    bytes replaced rather than failing, tagged with their split."""
    df = spark.read.option("recursiveFileLookup", True).text(paths)
    return df.select(F.make_valid_utf8("value").alias("value"),
                     F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mono"))


def number_lines(tagged: DataFrame, name: str = "line_index", per_file: bool = False) -> DataFrame:
    """Dense 0-based line numbers in file order (files in path order with
    appended batches last, lines in order within each), for rows produced by :func:`read_lines`.

    With ``per_file`` the numbering restarts at 0 in every file.
    """
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.unboundedPreceding, -1
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(*before)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    if not per_file:
        # One row per file gets the running total of
        # the files before it.
        files = splits.groupBy("_file").agg(F.sum("_n").alias("_file_n"))
        files = files.withColumn("_file_offset", F.coalesce(
            F.sum("_file_n").over(Window.orderBy(F.col("_file").rlike(APPENDED), "_file").rowsBetween(*before)), F.lit(0)))
        splits = (splits.join(broadcast_if_small(files.select("_file", "_file_offset")), "_file")
                  .withColumn("_offset", F.col("_offset") + F.col("_file_offset")))
    starts = broadcast_if_small(splits.select("_file", "_block", "_offset", "_first"))
    numbered = tagged.join(starts, ["_file", "_block"])
    return (numbered.withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_block", "_offset", "_first", "_mono"))


def read_numbered_lines(spark: SparkSession, paths: str | list[str],
                        name: str = "line_index") -> DataFrame:
    """``(line_index, text)`` for every line of the files, in file order."""
    return number_lines(read_lines(spark, paths), name).select(
        name, F.col("value").alias("text"))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A training corpus, one document per line: ``(doc_id, text)`` with
    ``doc_id`` the 0-based line number.  Not parsed as CSV."""
    return read_numbered_lines(spark, path, "doc_id")


def write_lines(df: DataFrame, out_dir: str, column: str = "text", files: int | None = None) -> str:
    """Write one line per row into a new batch folder of ``out_dir``.

    Batch folders sort by time, so file order stays append order.
    ``files`` fixes the number of files (rows keep their order when
    ``df`` is ordered and ``files`` is 1)."""
    out = new_run_path(out_dir, prefix="batch")
    data = df.select(F.col(column).cast("string"))
    if files:
        data = data.coalesce(files)
    data.write.text(out)
    return out


def append_corpus(lines: DataFrame, corpus_dir: str, column: str = "text") -> str:
    """Append comma-free post texts to a corpus folder, one per line,
    without rewriting its existing files."""
    return write_lines(lines.select(F.translate(column, ",", "").alias("text")), corpus_dir)
