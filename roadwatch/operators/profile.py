"""Accident profiles: value counts, masks, scatter points and time tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.functions.values import mask_at_or_below
from roadwatch.operators.ranking import with_row_index


def value_counts(df: DataFrame, column: str, name: str = "accidents") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def masked_counts(df: DataFrame, column: str, thresholds: list[int]) -> DataFrame:
    """Rows per value after masking at each threshold in turn (values not
    above it become 0, nulls included).  No row is removed, so the counts sum
    to the number of rows."""
    masked = F.col(column)
    for t in thresholds:
        masked = mask_at_or_below(masked, t)
    if not thresholds:
        masked = masked.cast("int")
    return df.groupBy(masked.alias("masked")).agg(F.count(F.lit(1)).alias("accidents"))


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct (x, y) points with both present, and how many rows share each."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(x, y).agg(F.count(F.lit(1)).alias("accidents")))


def staged_scatter(df: DataFrame, x: str, y: str, thresholds: list[int], stage: str) -> DataFrame:
    """Scatter points before (stage ``raw``) and after masking ``y``.

    After masking, every row with a present ``x`` counts, since the mask
    turns missing ``y`` into 0.
    """
    raw = scatter_points(df, x, y).select(F.lit("raw").alias("stage"), x, y, "accidents")
    masked_y = F.col(y)
    for t in thresholds:
        masked_y = mask_at_or_below(masked_y, t)
    masked = (df.where(F.col(x).isNotNull())
              .groupBy(F.col(x), masked_y.alias(y)).agg(F.count(F.lit(1)).alias("accidents"))
              .select(F.lit(stage).alias("stage"), x, y, "accidents"))
    return raw.unionByName(masked)


def rank_by_frequency(counts: DataFrame, value: str, count: str) -> DataFrame:
    """Add ``rank``: 0-based position by count descending, then value."""
    return with_row_index(counts, [F.desc(count), F.asc_nulls_first(value)])


def accidents_per_year(typed: DataFrame) -> DataFrame:
    """Accidents per year text, ranked by count descending then year."""
    counts = typed.groupBy("year").agg(F.count(F.lit(1)).alias("accidents"))
    return rank_by_frequency(counts, "year", "accidents").select("year", "accidents", "rank")


def by_hour(typed: DataFrame) -> DataFrame:
    """Accidents and casualties per hour of day (null hour is its own group)."""
    return (typed.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.coalesce(F.sum("casualties"), F.lit(0)).cast("bigint").alias("casualties")))


def weekday_totals(typed: DataFrame, high: int = 7) -> DataFrame:
    """Casualty totals, means and high-casualty counts per weekday."""
    return (typed.groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.coalesce(F.sum("casualties"), F.lit(0)).cast("bigint").alias("casualties"),
                 F.avg("casualties").alias("mean_casualties"),
                 F.count_if(F.col("casualties") > high).alias("high_casualty")))
