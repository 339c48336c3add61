"""CSV and tab-separated readers and writers for the raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from roadwatch.operators.sizing import small_rows
from roadwatch.sources.commit import new_run_path
from roadwatch.sources.lines import number_lines, read_lines

# Column layout of the national accident file; the first, unnamed column is
# the file's own row index.
ACCIDENT_COLUMNS = [
    ("row_index", "bigint"), ("accident_index", "string"),
    ("location_easting_osgr", "int"), ("location_northing_osgr", "int"),
    ("longitude", "string"), ("latitude", "string"), ("police_force", "int"),
    ("accident_severity", "int"), ("number_of_vehicles", "int"),
    ("number_of_casualties", "string"), ("date", "string"), ("day_of_week", "int"),
    ("time", "string"), ("local_authority_district", "int"), ("road_type", "int"),
    ("speed_limit", "int"), ("weather_conditions", "int"), ("urban_or_rural_area", "int"),
    ("lsoa_of_accident_location", "string"),
]

POST_COLUMNS = [
    ("post_id", "bigint"), ("created_at", "timestamp"), ("collected_at", "timestamp"),
    ("user_id", "bigint"), ("screen_name", "string"), ("lang", "string"), ("source", "string"),
    ("reply_to_post_id", "bigint"), ("retweet_count", "int"), ("favorite_count", "int"),
    ("place_full_name", "string"), ("text", "string"), ("geo", "string"),
]

# Most header lines a keyless label file may repeat (one per appended rerun).
HEADER_LIMIT = 10_000

# Tab-separated place list, one place per line, no header.
GAZETTEER_FIELDS = [
    ("place_id", "bigint"), ("name", "string"), ("asciiname", "string"),
    ("alternatenames", "string"), ("latitude", "double"), ("longitude", "double"),
    ("feature_class", "string"), ("feature_code", "string"), ("country_code", "string"),
    ("admin1_code", "string"), ("population", "bigint"), ("elevation", "int"),
    ("timezone", "string"), ("modification_date", "date"), ("suburb", "string"),
    ("city", "string"),
]


def _string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def drop_header_rows(df: DataFrame, header: list[str] | None = None) -> DataFrame:
    """Remove every row equal to the header (a file appended to itself, or
    concatenated parts, repeats it mid-file)."""
    names = header or df.columns
    is_header = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.lit(h)) for c, h in zip(df.columns, names)])
    return df.where(~is_header)


def _typed(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(n).try_cast(t).alias(n) if t != "string" else F.col(n)
                       for n, t in layout])


def _read_headed_csv(spark: SparkSession, path: str, layout: list[tuple[str, str]],
                     multiline: bool, header: list[str] | None) -> DataFrame:
    """The fields as text, without rows equal to ``header`` (by default the
    file's first line)."""
    reader = (spark.read.schema(_string_schema([n for n, _ in layout])).option("escape", '"')
              .option("multiLine", multiline).option("mode", "PERMISSIVE"))
    first = header or reader.option("header", False).csv(path).first()
    raw = reader.option("header", True).csv(path)
    return drop_header_rows(raw, list(first)) if first else raw


def read_accidents_csv(spark: SparkSession, path: str, header: list[str] | None = None) -> DataFrame:
    """The accident CSV as a typed table.  The leading unnamed index column
    becomes ``row_index``; repeated header rows are dropped; text fields
    (coordinates, casualties, dates) stay text for the parsing operators."""
    raw = _read_headed_csv(spark, path, ACCIDENT_COLUMNS, multiline=False, header=header)
    return _typed(raw, ACCIDENT_COLUMNS)


def read_posts_csv(spark: SparkSession, path: str, header: list[str] | None = None,
                   multiline: bool = True) -> DataFrame:
    """Collected posts from quoted CSV whose text may hold commas, doubled
    quotes and line breaks; repeated header rows are dropped."""
    raw = _read_headed_csv(spark, path, POST_COLUMNS, multiline=multiline, header=header)
    return _typed(raw, POST_COLUMNS)


def read_post_fields(spark: SparkSession, path: str, text_pos: int = 24, geo_pos: int = 25,
                     multiline: bool = True) -> DataFrame:
    """The text and geo fields of a wide post CSV, picked by position.

    The file is read with its header (every field as text), rows equal to the
    header are dropped, and ``post_id`` is a unique id per kept row, for
    joining results back to the rows.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
           .csv(path))
    names = raw.columns
    kept = drop_header_rows(raw, names).select(F.col(names[text_pos]).alias("text"),
                                               F.col(names[geo_pos]).alias("geo"))
    return kept.withColumn("post_id", F.monotonically_increasing_id()).select("post_id", "text", "geo")


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed label file ``doc_id,b``.  Repeated header lines (left by
    appended reruns) are dropped; ``b`` is null where it is not 0 or 1."""
    raw = (spark.read.schema(_string_schema(["doc_id", "b"])).option("header", True).csv(path))
    raw = drop_header_rows(raw, ["doc_id", "b"])
    return raw.select(F.col("doc_id").try_cast("bigint").alias("doc_id"),
                      F.when(F.col("b").isin("0", "1"), F.col("b").cast("int")).alias("b"))


def read_row_labels(spark: SparkSession, path: str, header: str = "b") -> DataFrame:
    """A keyless label file: a header line, then one 0 or 1 per corpus line,
    tied to the corpus by line order.  ``doc_id`` is the 0-based position
    among the label lines; header lines repeated by appended reruns are not
    counted.  Values other than 0 and 1 give a null label."""
    lines = number_lines(read_lines(spark, path), "_line")
    is_header = F.trim(F.col("value")) == F.lit(header)
    # Repeated headers are few (one per appended rerun); their positions are
    # collected under a size check and inlined into the expression.
    found = small_rows(lines.where(is_header).select("_line"), HEADER_LIMIT)
    if found is None:
        raise ValueError(f"more than {HEADER_LIMIT} header lines in {path}")
    positions = F.array(*[F.lit(r[0]) for r in found]) if found else F.array().cast("array<bigint>")
    before = F.size(F.filter(positions, lambda h: h < F.col("_line")))
    value = F.trim(F.col("value"))
    return lines.where(~is_header).select((F.col("_line") - before).alias("doc_id"),
                                          F.when(value.isin("0", "1"), value.cast("int")).alias("b"))


def read_gazetteer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated place list read by position.

    Lines with too many or too few fields are skipped; ``line_no`` is the
    0-based line in file order (files in path order).  Empty fields are
    null.
    """
    lines = number_lines(read_lines(spark, path), "line_no")
    fields = F.split(F.col("value"), "\t", -1)
    width = len(GAZETTEER_FIELDS)
    cells = lines.where(F.size(fields) == width).select(
        "line_no", *[F.nullif(F.get(fields, i), F.lit("")).alias(n)
                     for i, (n, _) in enumerate(GAZETTEER_FIELDS)])
    typed = cells.select("line_no", *[F.col(n).try_cast(t).alias(n) if t != "string" else F.col(n)
                                      for n, t in GAZETTEER_FIELDS])
    return typed.select("place_id", "line_no", *[n for n, _ in GAZETTEER_FIELDS[1:]])


def write_gazetteer_tsv(df: DataFrame, out_dir: str) -> str:
    """Write places as tab-separated lines in ``line_no`` order: the sort
    writes one part file per range, named by partition index, so reading
    the files in path order gives the lines back in order."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(n).cast("string"), F.lit("")) for n, _ in GAZETTEER_FIELDS])
    out = new_run_path(out_dir)
    df.orderBy("line_no").select(line.alias("value")).write.text(out)
    return out


def write_csv(df: DataFrame, out_dir: str, files: int | None = None) -> str:
    """Write a headed, quoted CSV folder as a new committed run."""
    out = new_run_path(out_dir)
    data = df.coalesce(files) if files else df
    # Spark trims texts when it writes unless told otherwise.
    (data.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    return out


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_csv`."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(path))


def write_labels(labels: DataFrame, out_dir: str) -> str:
    """Labels as a headed CSV ``doc_id,b`` keyed by document; a rerun adds a
    new committed run that replaces this one for readers."""
    return write_csv(labels.select("doc_id", F.col("label").alias("b")), out_dir)


def write_ranked_places(ranked_rows: DataFrame, out_dir: str) -> str:
    """Ranked places as a headed CSV with the 0-based rank first."""
    return write_csv(ranked_rows.select("rank", "place", "incidents", "lat", "lon", "casualties"),
                     out_dir)


def write_coordinates(points: DataFrame, out_dir: str) -> str:
    """Coordinates of located posts with an index column."""
    return write_csv(points.select("index", "post_id", "lat", "lon"), out_dir)


def write_map_points(points: DataFrame, out_dir: str) -> str:
    """Map points as a headed CSV ``sno,place,lat,lon``."""
    return write_csv(points.select("sno", "place", "lat", "lon"), out_dir)


def read_map_points(spark: SparkSession, path: str) -> DataFrame:
    """Map points or ranked places read back by the column names ``lat`` and ``lon``."""
    df = spark.read.option("header", True).option("escape", '"').csv(path)
    return df.withColumn("lat", F.col("lat").try_cast("double")).withColumn(
        "lon", F.col("lon").try_cast("double"))
