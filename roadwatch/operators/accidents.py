"""Typing, de-duplication and grid cells of accident records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.functions.geo import grid_cell
from roadwatch.functions.values import hour_of_time, to_double, to_int, year_text

INDEX_COLUMN = "row_index"


def typed_accidents(raw: DataFrame) -> DataFrame:
    """Parse the text fields of accident records and keep every row.

    Adds ``lat``/``lon`` (decimal text, else null), ``casualties`` (signed
    integer text, else null), ``year`` (text after the last ``/`` of the
    date), ``hour`` (from an ``H:MM``/``HH:MM`` time) and ``valid_position``.
    All source columns are kept unchanged.
    """
    return (raw
            .withColumn("lat", to_double("latitude"))
            .withColumn("lon", to_double("longitude"))
            .withColumn("casualties", to_int("number_of_casualties"))
            .withColumn("year", year_text("date"))
            .withColumn("hour", hour_of_time("time"))
            .withColumn("valid_position", F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def calendar_year(date: str = "date") -> Column:
    """The year of a valid calendar date written dd/mm/yyyy or yyyy-mm-dd, else
    null."""
    text = F.col(date)
    return F.year(F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
                  .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")))


def accident_points(raw: DataFrame, *extra: str) -> DataFrame:
    """``row_index``, parsed ``lat``/``lon``, the casualty count and any
    ``extra`` source columns."""
    return raw.select(INDEX_COLUMN,
                      to_double("latitude").alias("lat"),
                      to_double("longitude").alias("lon"),
                      to_int("number_of_casualties").alias("casualties"), *extra)


def with_cells(df: DataFrame, lat: str = "lat", lon: str = "lon", decimals: int = 2) -> DataFrame:
    """Add ``lat_cell``/``lon_cell``: coordinates on the grid of ``decimals``
    places, as integers."""
    return (df.withColumn("lat_cell", grid_cell(lat, decimals))
              .withColumn("lon_cell", grid_cell(lon, decimals)))


def drop_index_column(df: DataFrame) -> DataFrame:
    """Remove the leading unnamed index column of the accident file."""
    return df.drop(df.columns[0])


def table_shape(df: DataFrame, dropped: int = 1) -> DataFrame:
    """Row count and column count, after dropping ``dropped`` index columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns) - dropped).cast("int").alias("columns"))


def dedupe_accidents(raw: DataFrame, key: str = "accident_index") -> DataFrame:
    """One row per ``accident_index``: the row with the lowest ``row_index``,
    all columns unchanged, plus ``copies``, the number of rows sharing it."""
    others = [c for c in raw.columns if c != key]
    kept = F.min_by(F.struct(*others), INDEX_COLUMN).alias("_kept")
    return (raw.groupBy(key).agg(kept, F.count(F.lit(1)).alias("copies"))
            .select(*[F.col("_kept").getField(c).alias(c) if c != key else F.col(c)
                      for c in raw.columns], "copies"))
