"""Column functions: parsing, rounding, geo literals, tokens and masks."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from roadwatch.functions import geo, text, values


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_grid_cell_rounds_the_exact_binary_value(spark):
    got = _one(spark, geo.grid_cell("x"), [(51.505,), (51.515,), (51.525,), (51.535,), (-0.125,)], "x double")
    assert got == [5151, 5152, 5152, 5153, -12]


def test_grid_cell_merges_negative_zero(spark):
    assert _one(spark, geo.grid_cell("x"), [(-0.000545,), (0.000483,), (None,)], "x double") == [0, 0, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False), min_size=1, max_size=40))
def test_grid_cell_equals_python_round(spark, xs):
    got = _one(spark, geo.grid_cell("x"), [(x,) for x in xs], "x double")
    want = [int(round(round(x, 2) * 100)) for x in xs]
    assert got == want


def test_to_double_and_to_int(spark):
    rows = [(" 51.5 ",), ("NULL",), ("",), ("51.5000",), ("NaN",), ("x",), (None,), ("-0.125",)]
    assert _one(spark, values.to_double("t"), rows, "t string") == [51.5, None, None, 51.5, None, None, None, -0.125]
    rows = [("2",), ("x",), ("2.0",), (" 3",), ("NaN",), ("-1",), ("",), (None,)]
    assert _one(spark, values.to_int("t"), rows, "t string") == [2, None, None, 3, None, -1, None, None]


def test_year_text(spark):
    rows = [("04/01/2005",), ("2005-01-04",), ("04/",), (None,)]
    assert _one(spark, values.year_text("d"), rows, "d string") == ["2005", "2005-01-04", "", None]


def test_hour_of_time(spark):
    rows = [("07:00",), ("7:05",), ("24:00",), ("12:60",), ("x",), (None,), ("123:00",)]
    assert _one(spark, values.hour_of_time("t"), rows, "t string") == [7, 7, None, None, None, None, None]


def test_mask_keeps_rows_and_zeroes_small_values(spark):
    rows = [(7.0,), (8.0,), (None,), (float("nan"),)]
    assert _one(spark, values.mask_at_or_below("c", 7), rows, "c double") == [0, 8, 0, 0]


def test_parse_geo_variants(spark):
    rows = [("{'type': 'Point', 'coordinates': [40.7, -73.9]}",),
            ("{u'coordinates': [40.7, -73.9]}",),
            ("junk",), ("{'coordinates': [40.7]}",), ("None",), ("{}",),
            ("{'type': 'Point', 'coordinates': None}",)]
    got = [tuple(p) if p is not None else None
           for p in _one(spark, geo.parse_geo("g"), rows, "g string")]
    assert got == [(40.7, -73.9), (40.7, -73.9), (None, None), (None, None), (None, None),
                   (None, None), (None, None)]


def test_box_is_strict(spark):
    rows = [(40.658994, -73.950684), (40.4774, -74.0), (-73.95, 40.66)]
    assert _one(spark, geo.in_box("lat", "lon"), rows, "lat double, lon double") == [True, False, False]


def test_haversine_matches_formula(spark):
    got = _one(spark, geo.haversine("a", "b", "c", "d"), [(51.5, -0.1, 52.5, 1.0)],
               "a double, b double, c double, d double")[0]
    p1, p2 = math.radians(51.5), math.radians(52.5)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(1.1) / 2) ** 2
    assert abs(got - 2 * 6371.0 * math.asin(math.sqrt(h))) < 1e-9


def test_tokens_drop_mixed_pieces(spark):
    # Made-up post texts for the test.
    rows = [("#Accident on M25, road-closed! @police",), ("The road's closed. See http://t.co/lane",),
            ("",), (None,)]
    got = _one(spark, text.word_tokens("t"), rows, "t string")
    assert got == [["Accident", "on", "police"], ["The", "road", "closed", "See", "http"], [], []]


def test_stop_words_then_lowercase(spark):
    expr = text.lowercase(text.remove_words(F.col("tokens"), ["the"]))
    assert _one(spark, expr, [(["The", "the", "Road"],)], "tokens array<string>") == [["the", "road"]]


def test_multi_hot_and_score(spark):
    vocab = ["road", "closed", "police"]
    expr = text.feature_sum(text.multi_hot(F.col("t"), vocab))
    rows = [(["road", "road", "road"],), (["road", "closed"],), (["police", "road", "closed"],)]
    assert _one(spark, expr, rows, "t array<string>") == [1, 2, 3]
    inactive = text.multi_hot(F.col("t"), vocab, [True, False, True])
    assert _one(spark, inactive, [(["road", "closed"],)], "t array<string>") == [[1, 0, 0]]


def test_strip_commas(spark):
    assert _one(spark, text.strip_commas("t"), [("a, b,c",)], "t string") == ["a bc"]
