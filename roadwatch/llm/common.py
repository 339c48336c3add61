"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadwatch.session import scratch_path

# A word is a run of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared checkpoint
    folder and read it back.

    This cuts the lineage: a lost executor never repeats the work above it,
    several readers share one result, and the optimizer knows the real size
    when it chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda variable holds the value, so the optimizer cannot copy an
    expensive expression into every place that mentions it.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    For texts of ASCII alone that is what ``lower`` does, only faster.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def running_start(df: DataFrame, groups: Sequence[str], order: Sequence[str], weight: str,
                  name: str, rows: int, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows before this one in
    its group.

    A group may hold a large share of all rows, so no task sorts a whole
    group.  Rows fall into buckets by a hash of ``order`` (``rows``, the row
    count, sets how many), buckets are summed on their own, and each row adds
    its bucket's start to its place inside the bucket.  The order within a
    group is therefore pseudo-random but the same in every run.
    """
    buckets = max(1, -(-rows // rows_per_bucket))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    starts = (df.groupBy(*groups, "_bucket").agg(F.sum(weight).alias("_sum"))
              .withColumn("_start", F.sum("_sum").over(Window.partitionBy(*groups).orderBy("_bucket")) - F.col("_sum"))
              .drop("_sum"))
    placed = df.withColumn("_inside", F.sum(weight).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(weight))
    on = [placed[c].eqNullSafe(starts[c]) for c in [*groups, "_bucket"]]
    joined = placed.join(starts, on)
    return joined.select(*[placed[c] for c in df.columns if c != "_bucket"],
                         (F.col("_start") + F.col("_inside")).alias(name))
