"""Jobs over the accident records and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch import tables
from roadwatch.operators import accidents as acc
from roadwatch.operators import hotspots, places, profile, risk
from roadwatch.operators.sizing import broadcast_if_small


def _accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.ACCIDENTS)


def _gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.GAZETTEER)


def _placed_accidents(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    gazetteer = _gazetteer(spark, tables_dir)
    cells = places.place_per_cell(gazetteer)
    raw = _accidents(spark, tables_dir)
    points = acc.with_cells(acc.accident_points(raw, *extra))
    return places.attach_place(points, cells, cell_bound=gazetteer.count())


def ranked_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places ranked by number of accidents, with casualty totals and a
    representative point; unmatched accidents form one null-place group."""
    return places.ranked_places(_placed_accidents(spark, tables_dir))


def ranked_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells ranked by number of accidents, with the place naming each."""
    gazetteer = _gazetteer(spark, tables_dir)
    ranked = places.cell_ranked_places(_placed_accidents(spark, tables_dir))
    names = broadcast_if_small(places.place_per_cell(gazetteer).select("place_id", "place"),
                               rows=gazetteer.count())
    return ranked.join(names, "place_id", "left").select(
        "rank", "lat_cell", "lon_cell", "place_id", "place", "incidents", "casualties")


def ranked_place_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per place name split into fatal, serious and slight."""
    return places.severity_by_place(_placed_accidents(spark, tables_dir, "accident_severity"))


def place_accident_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per place name and year with the change from the year before."""
    placed = _placed_accidents(spark, tables_dir, "date").select("place", acc.calendar_year().alias("year"))
    return places.yearly_trend(placed)


def ranked_place_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked places with the map marker radius (10 above 40 casualties, else 3)."""
    return places.map_markers(ranked_places(spark, tables_dir))


def accident_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accident with its parsed position and 0.01-degree grid cell."""
    points = acc.with_cells(acc.accident_points(_accidents(spark, tables_dir)))
    return points.select("row_index", "lat", "lon", "lat_cell", "lon_cell")


def ingest_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer places with usable coordinates: id, file line, name exactly
    as given, coordinates and address parts."""
    return places.usable_places(_gazetteer(spark, tables_dir)).select(*places.GAZETTEER_COLUMNS)


def place_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell-to-place lookup, the last gazetteer line naming each cell."""
    return places.place_per_cell(_gazetteer(spark, tables_dir))


def attach_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accident with the place naming its grid cell, or null."""
    return _placed_accidents(spark, tables_dir).select("row_index", "lat", "lon", "place_id", "place")


def unmatched_accident_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents without a place, split into missing position and unnamed cell."""
    return places.unmatched_share(_placed_accidents(spark, tables_dir))


def ingest_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accident table, every source column kept, with typed position,
    casualty, year and hour fields."""
    return acc.typed_accidents(_accidents(spark, tables_dir))


def dedupe_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accident reference: the first occurrence in file order with
    all its columns, and its number of copies."""
    return acc.dedupe_accidents(_accidents(spark, tables_dir))


def _distinct_accidents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    wanted = _accidents(spark, tables_dir).select(acc.INDEX_COLUMN, "accident_index", *columns)
    return acc.dedupe_accidents(wanted)


def accident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of accidents by density, whatever grid cell or place they lie in."""
    distinct = _distinct_accidents(spark, tables_dir, "latitude", "longitude", "number_of_casualties", "accident_severity")
    return hotspots.accident_clusters(acc.accident_points(distinct, "accident_severity"))


def severity_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much weekday, road type, speed limit, weather and area each raise the
    odds of a severe accident."""
    return risk.severity_odds(_distinct_accidents(spark, tables_dir, "accident_severity", *risk.FACTORS))


def accident_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the accident table without its index column."""
    return acc.table_shape(_accidents(spark, tables_dir))


def _casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.typed_accidents(_accidents(spark, tables_dir))


def casualty_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per parsed casualty count, nulls left out."""
    return profile.value_counts(_casualties(spark, tables_dir), "casualties")


def casualty_counts_masked_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per casualty value after counts of 7 or less become 0."""
    return profile.masked_counts(_casualties(spark, tables_dir), "casualties", [7])


def casualty_counts_masked_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per casualty value after masking at 7, then at 20."""
    return profile.masked_counts(_casualties(spark, tables_dir), "casualties", [7, 20])


def accidents_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per year text, most frequent first."""
    return profile.accidents_per_year(_casualties(spark, tables_dir))


def casualties_vs_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (vehicles, casualties) scatter points with their counts."""
    return profile.scatter_points(_casualties(spark, tables_dir), "number_of_vehicles", "casualties")


def casualties_vs_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(severity, casualties) scatter points, raw and after the 7 then 20 masks."""
    return profile.staged_scatter(_casualties(spark, tables_dir), "accident_severity",
                                  "casualties", [7, 20], "masked_20")


def casualties_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(weekday, casualties) scatter points, raw and after the 7 mask."""
    return profile.staged_scatter(_casualties(spark, tables_dir), "day_of_week",
                                  "casualties", [7], "masked_7")


def casualties_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accident's unmasked casualty count against its time text."""
    return _casualties(spark, tables_dir).select("row_index", "time", "casualties")


def accidents_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and casualties per hour of day."""
    return profile.by_hour(_casualties(spark, tables_dir))


def weekday_casualty_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualty totals, means and high-casualty counts per weekday."""
    return profile.weekday_totals(_casualties(spark, tables_dir))


def accident_profile(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The summary tables of an accident file, by name: its shape, casualty
    counts before and after the 7 and 20 masks, the scatter points, the time
    list and the yearly, hourly and weekday tables."""
    return {
        "shape": accident_table_shape(spark, tables_dir),
        "casualty_counts": casualty_value_counts(spark, tables_dir),
        "masked_7": casualty_counts_masked_7(spark, tables_dir),
        "masked_20": casualty_counts_masked_20(spark, tables_dir),
        "vehicles": casualties_vs_vehicles(spark, tables_dir),
        "severity": casualties_vs_severity(spark, tables_dir),
        "weekday": casualties_vs_weekday(spark, tables_dir),
        "time": casualties_by_time(spark, tables_dir),
        "per_year": accidents_per_year(spark, tables_dir),
        "per_hour": accidents_by_hour(spark, tables_dir),
        "weekday_totals": weekday_casualty_totals(spark, tables_dir),
    }
