"""Gazetteer places: cell lookup, place attachment and place ranking."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from roadwatch.operators.accidents import with_cells
from roadwatch.operators.ranking import with_row_index
from roadwatch.operators.sizing import broadcast_if_small

GAZETTEER_COLUMNS = ["place_id", "line_no", "name", "latitude", "longitude", "suburb", "city"]


def usable_places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows whose latitude and longitude are both present."""
    return gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def place_per_cell(gazetteer: DataFrame, decimals: int = 2) -> DataFrame:
    """One row per grid cell that holds a place.

    The cell is named by the gazetteer line with the highest ``line_no`` (the
    last line of the file wins).  ``places_in_cell`` counts the lines in it.
    """
    cells = with_cells(usable_places(gazetteer).select(
        "place_id", "line_no", "name",
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), decimals=decimals)
    return (cells.groupBy("lat_cell", "lon_cell")
            .agg(F.max_by(F.struct("place_id", "name"), "line_no").alias("_last"),
                 F.count(F.lit(1)).alias("places_in_cell"))
            .select("lat_cell", "lon_cell",
                    F.col("_last.place_id").alias("place_id"),
                    F.col("_last.name").alias("place"),
                    "places_in_cell"))


def attach_place(points: DataFrame, cells: DataFrame, cell_bound: int | None = None) -> DataFrame:
    """Left-join each point to the place naming its cell; a point without a
    position or in an unnamed cell keeps null ``place_id`` and ``place``.

    ``points`` must carry ``lat_cell``/``lon_cell``.  The cell table is
    broadcast when it is small (``cell_bound`` may give an upper bound on its
    rows, such as the gazetteer size); otherwise it is shuffled.
    """
    lookup = broadcast_if_small(cells.select("lat_cell", "lon_cell", "place_id", "place"),
                                rows=cell_bound)
    return points.join(lookup, ["lat_cell", "lon_cell"], "left")


def ranked_places(placed: DataFrame) -> DataFrame:
    """Rank places by their number of accidents.

    Groups are place **names** (distant cells sharing a name merge), and all
    accidents without a place form one null group.  ``lat``/``lon`` are the
    unrounded coordinates of the group's first accident (lowest
    ``row_index``); ``casualties`` sums the parsed counts.  ``rank`` orders by
    incidents descending, then place with null first.

    Partial aggregation runs before the shuffle, so a group holding a large
    share of all accidents (the null group) costs one row per task.
    """
    groups = (placed.groupBy("place")
              .agg(F.count(F.lit(1)).alias("incidents"),
                   F.min_by("lat", "row_index").alias("lat"),
                   F.min_by("lon", "row_index").alias("lon"),
                   F.coalesce(F.sum("casualties"), F.lit(0)).cast("bigint").alias("casualties")))
    ranked = with_row_index(groups, [F.desc("incidents"), F.asc_nulls_first("place")])
    return ranked.select("rank", "place", "incidents", "lat", "lon", "casualties")


def cell_ranked_places(placed: DataFrame) -> DataFrame:
    """Rank grid cells by their number of accidents.

    Unlike :func:`ranked_places`, distant places that share a name stay apart.
    Cells without a place keep a null name; accidents without a position
    form one group with null cells.  ``rank`` orders by incidents
    descending, then by cell with nulls first.
    """
    # A cell's place id is fixed by the cell, so grouping by it too keeps
    # the aggregate on fixed-width keys.
    groups = (placed.groupBy("lat_cell", "lon_cell", "place_id")
              .agg(F.count(F.lit(1)).alias("incidents"),
                   F.coalesce(F.sum("casualties"), F.lit(0)).cast("bigint").alias("casualties")))
    ranked = with_row_index(groups, [F.desc("incidents"), F.asc_nulls_first("lat_cell"),
                                     F.asc_nulls_first("lon_cell")])
    return ranked.select("rank", "lat_cell", "lon_cell", "place_id", "incidents", "casualties")


def severity_by_place(placed: DataFrame) -> DataFrame:
    """Accidents per place name split by severity (1 fatal, 2 serious,
    3 slight); unmatched accidents form the null group."""
    sev = F.col("accident_severity")
    return (placed.groupBy("place")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(sev == 1).alias("fatal"),
                 F.count_if(sev == 2).alias("serious"),
                 F.count_if(sev == 3).alias("slight")))


def yearly_trend(placed: DataFrame) -> DataFrame:
    """Accidents per place name and year, and the change from the year before.

    ``placed`` has ``place`` and ``year``; rows without a year are left out.  Every
    place has a row for every year that occurs in any place, with 0 where it had
    no accident, so a quiet year counts as one.  The earliest year has no change.
    """
    counts = (placed.where(F.col("year").isNotNull()).groupBy("place", "year")
              .agg(F.count(F.lit(1)).alias("accidents")).persist(StorageLevel.MEMORY_AND_DISK))
    # Calendar dates have four-digit years, so there are at most 9,999.
    years = F.array(*[F.lit(r["year"]) for r in counts.select("year").distinct().orderBy("year").collect()])
    per_place = counts.groupBy("place").agg(F.map_from_entries(F.collect_list(F.struct("year", "accidents"))).alias("_own"))
    filled = F.transform(years.cast("array<int>"), lambda y: F.struct(
        y.alias("year"), F.coalesce(F.try_element_at("_own", y), F.lit(0)).cast("bigint").alias("accidents")))
    listed = per_place.select("place", filled.alias("_years")).select(
        "place", "_years", F.posexplode("_years").alias("_at", "_now"))
    before = F.when(F.col("_at") > 0, F.get("_years", F.col("_at") - 1)["accidents"])
    return listed.select("place", "_now.year", "_now.accidents", (F.col("_now.accidents") - before).alias("change"))


def map_markers(ranked_rows: DataFrame, threshold: int = 40, large: int = 10,
                small: int = 3) -> DataFrame:
    """Marker radius per ranked place: ``large`` above ``threshold`` casualties,
    otherwise (null included) ``small``."""
    return ranked_rows.withColumn(
        "radius", F.when(F.col("casualties") > threshold, large).otherwise(small).cast("int"))


def unmatched_share(placed: DataFrame) -> DataFrame:
    """How many points got no place, split into ``no_position`` (a coordinate
    is missing) and ``no_place`` (the cell is unnamed)."""
    no_position = F.col("lat").isNull() | F.col("lon").isNull()
    return (placed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(no_position).alias("no_position"),
        F.count_if(~no_position & F.col("place_id").isNull()).alias("no_place"),
        F.count_if(F.col("place_id").isNotNull()).alias("matched"))
        .withColumn("unmatched_pct",
                    F.when(F.col("total") > 0,
                           100.0 * (F.col("no_position") + F.col("no_place")) / F.col("total"))))
