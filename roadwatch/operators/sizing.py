"""Size checks that guard broadcasts and driver-side word lists."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

# A broadcast side above this many rows is shuffled instead.
BROADCAST_ROW_LIMIT = 2_000_000
# Word lists inlined into expressions (vocabularies, stop words, search
# terms) must stay below this many entries.
WORD_LIST_LIMIT = 50_000


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    ``rows`` may pass a known upper bound (for example the row count of the
    table the side is aggregated from) to skip counting.  Without one, the
    side is persisted and counted, so the join reads the counted rows
    instead of deriving them from their (possibly large) input again.
    Beyond the limit the side is left to a shuffle join, where adaptive
    execution still splits skewed partitions.
    """
    if rows is None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` so that a join with it shuffles both sides.

    For sides that grow with the input.  Spark guesses their size from
    compressed files, or from the rows before an array is unfolded, and may
    take a large side for a small one, which it would gather in the driver.
    """
    return df.hint("merge")


def small_rows(df: DataFrame, limit: int, order: str | None = None) -> list | None:
    """The rows of ``df`` (in ``order``) when it has at most ``limit`` rows,
    else None.  One job: at most ``limit + 1`` rows ever reach the driver."""
    picked = df.orderBy(order) if order else df
    rows = picked.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def word_list(df: DataFrame, column: str = "word", order: str | None = None,
              limit: int = WORD_LIST_LIMIT) -> list[str]:
    """Collect a fixed word list after checking that it is small."""
    rows = small_rows(df.select(column, *([order] if order and order != column else [])), limit, order)
    if rows is None:
        raise ValueError(f"word list has more than {limit} entries; join it instead")
    return [r[0] for r in rows]


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work (regular
    expressions, JSON and token arrays) when the input arrives in fewer
    partitions than the cluster has cores, as a single large file stored
    as one row group does.  An input already split at least that finely is
    returned unchanged, so large multi-file inputs are never reshuffled."""
    if df.isStreaming:
        # Each micro-batch is planned on its own; its files are its splits.
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        # The rows already pass through a shuffle, which spreads them.
        return df
    if plan.execute().getNumPartitions() >= target:
        return df
    return df.repartition(target)


def with_fields_once(df: DataFrame, value: Column) -> DataFrame:
    """Evaluate the struct ``value`` once per row and add its fields as
    columns.

    The fields come out of a generator (``inline`` of a one-element array).
    Filters on them cannot be pushed below a generator, so an expensive
    parse (JSON, regular expressions, tokens) is not substituted into every
    pushed-down predicate and evaluated once per reference.
    """
    return df.select("*", F.inline(F.array(value)))
