"""Committed output runs.

A job never deletes or overwrites a folder it was given.  Each run writes
into a new ``run-<time>-<id>`` folder under the output folder; Spark's
output committer writes the ``_SUCCESS`` marker only after every task's files
are in place.  Readers take the newest run that has the marker, so the
output of a stopped run is never visible, and a rerun replaces the previous
result for every reader at the moment it commits.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def new_run_path(out_dir: str, prefix: str = "run") -> str:
    """A new run folder under ``out_dir``; names sort by start time."""
    now = time.time()
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}"
    return f"{out_dir.rstrip('/')}/{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_paths(spark: SparkSession, folder: str, recursive: bool = False) -> list[str]:
    """File paths under ``folder`` (files only), sorted.  Unlike Spark's
    file index this keeps names that start with ``_`` or ``.``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    # Located listings ask for the permissions of every file, which may cost a
    # process each; plain ones do not.
    out, folders = [], [p]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if not status.isDirectory():
                out.append(status.getPath().toString())
            elif recursive:
                folders.append(status.getPath())
    return sorted(out)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files under ``folder``."""
    p, fs = _fs(spark, folder)
    return fs.getContentSummary(p).getLength()


def committed_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """Committed run folders under ``out_dir``, oldest first."""
    p, fs = _fs(spark, out_dir)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                runs.append(status.getPath().toString())
    return sorted(runs, key=lambda r: r.rsplit("/", 1)[-1])


def latest_committed(spark: SparkSession, out_dir: str) -> str | None:
    """The newest committed run folder under ``out_dir``, if any."""
    runs = committed_runs(spark, out_dir)
    return runs[-1] if runs else None
