"""A stored table that batches are merged into.

The table is a snapshot and the changes since.  A merge writes the batch as a
change and then commits a version: one small file that names the snapshot, the
changes and every batch merged so far.  Readers take the newest committed
version, so they see the table before or after a merge and never between, and a
batch that a version names is not merged again.  From time to time the changes
are folded into a new snapshot, which keeps reading as cheap as at the start.

One job at a time may merge into a table; any number may read it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.sources.commit import latest_committed, new_run_path

FOLD_AFTER = 8  # changes


@dataclass(frozen=True)
class Version:
    snapshot: str | None = None
    changes: tuple[str, ...] = ()
    stored: int = 0
    batches: dict[str, dict[str, int]] = field(default_factory=dict)  # what each batch did


class MergedTable:
    """The table in ``path`` with one visible row per ``key``.

    ``combine`` turns any number of rows into one per key, and gives the same
    result when some of them were combined before.  ``visible`` is a condition on
    combined rows: hidden ones stay stored, so that what they say is remembered.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str,
                 combine: Callable[[DataFrame], DataFrame], visible: str = "true", fold_after: int = FOLD_AFTER):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = spark.createDataFrame([], schema).schema
        self.combine, self.visible, self.fold_after = combine, visible, fold_after

    def version(self) -> Version:
        """The newest committed version; an empty one before the first merge."""
        run = latest_committed(self.spark, f"{self.path}/versions")
        if run is None:
            return Version()
        stored = json.loads(self.spark.read.text(run, wholetext=True).first()[0])
        return Version(**stored | {"changes": tuple(stored["changes"])})

    def _rows(self, version: Version) -> DataFrame:
        parts = [p for p in (version.snapshot, *version.changes) if p]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*parts)
        return self.combine(rows) if version.changes else rows

    def read(self) -> DataFrame:
        """The visible rows of the newest version."""
        return self._rows(self.version()).filter(self.visible)

    def _write(self, rows: DataFrame, kind: str) -> str:
        run = new_run_path(f"{self.path}/{kind}")
        rows.write.parquet(run)
        return run

    def _commit(self, version: Version) -> None:
        text = self.spark.createDataFrame([(json.dumps(asdict(version)),)], "value string")
        text.coalesce(1).write.text(new_run_path(f"{self.path}/versions"))

    def merge(self, batch: str, rows: DataFrame) -> dict[str, int]:
        """Merge ``rows`` as the batch of that name and return how many visible
        rows it ``added``, ``updated`` and ``removed``, and how many are
        ``stored`` after it.

        A batch merged before changes nothing and returns what it did then.
        """
        version = self.version()
        if batch in version.batches:
            return version.batches[batch]
        change = self._write(self.combine(rows.select(*self.schema.names)), "changes")
        # Only rows that the batch touches can have come, changed or gone.
        changed = self.spark.read.schema(self.schema).parquet(change)
        before = self._rows(version).join(changed.select(self.key), self.key, "left_semi").select(changed.columns)
        shown = F.expr(self.visible)
        states = before.select(self.key, shown.alias("old")).join(
            self.combine(before.union(changed)).select(self.key, shown.alias("new")), self.key, "right")
        old, new = F.coalesce("old", F.lit(False)), F.col("new")
        counts = states.agg(F.count_if(new & ~old).alias("added"), F.count_if(new & old).alias("updated"),
                            F.count_if(old & ~new).alias("removed")).first().asDict()
        counts["stored"] = version.stored + counts["added"] - counts["removed"]
        version = replace(version, changes=(*version.changes, change), stored=counts["stored"],
                          batches=version.batches | {batch: counts})
        if len(version.changes) >= self.fold_after:
            version = self._folded(version)
        self._commit(version)
        return counts

    def _folded(self, version: Version) -> Version:
        return replace(version, snapshot=self._write(self._rows(version), "snapshots"), changes=())

    def fold(self) -> None:
        """Fold all changes into a new snapshot; readers see no difference."""
        version = self.version()
        if version.changes:
            self._commit(self._folded(version))
