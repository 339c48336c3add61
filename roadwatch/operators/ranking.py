"""Dense 0-based numbering of rows in a global order.

A window over the whole table would pull every row into one task.  Instead
the rows are range-partitioned and sorted by the order (a distributed sort),
tagged with their partition and position, and checkpointed so that a
recomputed task gives the same tags.  Per-partition counts (one row per
partition) give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from roadwatch.session import checkpoint_root


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the index
    to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .persist(StorageLevel.MEMORY_AND_DISK))
    # The eager checkpoint counts the rows and then writes them; persisting
    # first lets the write read the sorted rows instead of sorting again.
    staged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    starts = (staged.groupBy("_part")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
              .withColumn("_offset", F.coalesce(
                  F.sum("_n").over(Window.orderBy("_part").rowsBetween(
                      Window.unboundedPreceding, -1)), F.lit(0))))
    indexed = staged.join(F.broadcast(starts.select("_part", "_offset", "_first")), "_part")
    return (indexed.withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .drop("_part", "_mono", "_offset", "_first"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 0.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``k``), so only ``k`` rows per task reach the final merge; the
    numbering window then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
