"""Hand-picked edge cases of the jobs and readers."""

import os

from pyspark.sql import functions as F

from roadwatch.operators import places, posts as ps
from roadwatch.operators.geocode import reverse_geocode
from roadwatch.plans import accident_jobs
from roadwatch.sources import tables_csv as tc
from roadwatch.sources.commit import latest_committed

GAZ = ("place_id bigint, line_no bigint, name string, latitude double, longitude double, "
       "suburb string, city string")


def test_equally_near_places_go_to_the_lower_id(spark):
    g = spark.createDataFrame([(9, 0, "far", 51.501, -0.1, None, "X"), (4, 1, "near", 51.499, -0.1, "S", None)], GAZ)
    pts = spark.createDataFrame([(51.5, -0.1), (10.0, 10.0), (None, None)], "lat double, lon double")
    out = {(r.lat, r.lon): (r.place_id, r.suburb, r.city) for r in reverse_geocode(pts, g, 1.0).collect()}
    assert out == {(51.5, -0.1): (4, "S", None), (10.0, 10.0): (None, None, None), (None, None): (None, None, None)}


def test_marker_radius(spark):
    df = spark.createDataFrame([(40,), (41,), (None,)], "casualties bigint")
    assert [r.radius for r in places.map_markers(df).collect()] == [3, 10, 3]


def test_no_located_post_gives_an_empty_typed_result(spark):
    schema = "post_id bigint, text string, geo string"
    df = spark.createDataFrame([(1, "x", "{'coordinates': [51.5, -0.1]}")], schema)
    scored = ps.within_box(ps.located(df)).withColumn("prediction", F.lit(1))
    out = ps.positive_coordinates(scored)
    assert out.count() == 0 and out.columns == ["post_id", "lat", "lon"]


def test_place_names_with_commas_survive_a_file_round_trip(spark, scratch):
    rows = spark.createDataFrame([(0, 'St Mary\'s, "Upper"', 3, 51.5, -0.1, 4)],
                                 "rank bigint, place string, incidents bigint, lat double, lon double, casualties bigint")
    tc.write_ranked_places(rows, scratch)
    back = tc.read_map_points(spark, latest_committed(spark, scratch)).first()
    assert back.place == 'St Mary\'s, "Upper"' and back.lat == 51.5


def test_keyless_label_file_is_tied_by_line_order(spark, scratch):
    # Made-up label file for the test; "x" is a deliberately bad value.
    with open(os.path.join(scratch, "labels.csv"), "w") as f:
        f.write("b\n1\n0\nb\n1\nx\n")
    out = sorted((r.doc_id, r.b) for r in tc.read_row_labels(spark, os.path.join(scratch, "labels.csv")).collect())
    assert out == [(0, 1), (1, 0), (2, 1), (3, None)]


def test_profile_bundle_has_every_table(spark, sf0001):
    tables = accident_jobs.accident_profile(spark, sf0001)
    assert set(tables) >= {"shape", "casualty_counts", "masked_7", "masked_20", "per_year", "weekday_totals"}
    assert tables["masked_7"].agg(F.sum("accidents")).first()[0] == tables["shape"].first().rows


def test_union_keeps_repeats_and_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "post_id bigint, geo string")
    b = spark.createDataFrame([(1, 2.0), (1, 2.0)], "post_id bigint, lat double")
    out = sorted(((r.post_id, r.geo, r.lat) for r in ps.union_batches(a, b).collect()), key=repr)
    assert out == sorted([(1, None, 2.0), (1, None, 2.0), (1, "x", None)], key=repr)
