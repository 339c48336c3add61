"""Per-batch committed folders for foreachBatch sinks.

Micro-batch ``n`` writes ``<out>/batch=<n>/run=<id>``; Spark's committer adds
``_SUCCESS`` last.  A batch replayed after a restart looks into its own folder
alone, finds a committed run there and writes nothing, so each batch lands
exactly once and costs the same however many came before.  Readers scan one
committed run per batch together, with the batch number as a column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadwatch.sources.commit import SUCCESS_MARKER, _fs


def committed_batches(spark: SparkSession, out_dir: str, batch: int | str = "*") -> dict[int, str]:
    """Committed folder per batch id (the first by name if a batch was written
    twice), of all batches or of one."""
    pattern, fs = _fs(spark, f"{out_dir.rstrip('/')}/batch={batch}/run=*/{SUCCESS_MARKER}")
    found: dict[int, str] = {}
    for folder in sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or []):
        found.setdefault(int(folder.split("/")[-2].removeprefix("batch=")), folder)
    return found


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is committed."""
    if committed_batches(df.sparkSession, out_dir, batch_id):
        return False
    df.write.parquet(f"{out_dir.rstrip('/')}/batch={batch_id}/run={uuid.uuid4().hex}")
    return True


def read_all_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows of every committed batch in one scan, with their ``batch``."""
    found = committed_batches(spark, out_dir)
    if not found:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return (spark.read.schema(f"{schema}, batch bigint, run string").option("basePath", out_dir)
            .parquet(*found.values()).drop("run"))
