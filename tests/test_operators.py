"""Operators on small tables built by the tests, with odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.functions.geo import haversine
from roadwatch.operators import accidents as acc
from roadwatch.operators import labels as lb
from roadwatch.operators import places, posts as ps
from roadwatch.operators.classifier import OneClassError, fit_naive_bayes
from roadwatch.operators.geocode import reverse_geocode
from roadwatch.operators.ranking import top_k, with_row_index
from roadwatch.operators.tokens import keep_dictionary_words

GAZ = ("place_id bigint, line_no bigint, name string, latitude double, longitude double, "
       "suburb string, city string")


def test_last_line_names_the_cell(spark):
    g = spark.createDataFrame([(1, 0, "A", 51.501, -0.121, None, None), (2, 1, "B", 51.502, -0.122, None, None),
                               (3, 2, "C", None, -0.1, None, None)], GAZ)
    cells = places.place_per_cell(g).collect()
    assert [(r.place, r.place_id, r.places_in_cell) for r in cells] == [("B", 2, 2)]


def test_unmatched_accidents_share_one_null_group(spark):
    g = spark.createDataFrame([(1, 0, "A", 51.50, -0.12, None, None), (2, 1, "A", 53.00, -1.00, None, None)], GAZ)
    pts = spark.createDataFrame(
        [(0, 51.5001, -0.1201, 2), (1, None, -0.12, 1), (2, 40.0, -70.0, None), (3, 53.001, -1.001, 4)],
        "row_index bigint, lat double, lon double, casualties int")
    placed = places.attach_place(acc.with_cells(pts), places.place_per_cell(g))
    out = {r.place: r for r in places.ranked_places(placed).collect()}
    assert out["A"].incidents == 2 and out["A"].casualties == 6
    assert out[None].incidents == 2 and out[None].casualties == 1
    assert [r.rank for r in sorted(out.values(), key=lambda r: r.rank)] == [0, 1]


def test_representative_point_is_the_first_row_even_when_null(spark):
    g = spark.createDataFrame([(1, 0, "A", 51.50, -0.12, None, None)], GAZ)
    pts = spark.createDataFrame([(5, None, -0.12, 1), (7, 51.5, -0.12, 1)],
                                "row_index bigint, lat double, lon double, casualties int")
    placed = places.attach_place(acc.with_cells(pts), places.place_per_cell(g))
    null_group = [r for r in places.ranked_places(placed).collect() if r.place is None][0]
    assert null_group.lat is None and null_group.lon == -0.12


def _brute_nearest(points, gaz, max_km):
    best = {}
    for lat, lon in points:
        cands = []
        for pid, _, name, glat, glon, _, _ in gaz:
            if glat is None or glon is None:
                continue
            p1, p2 = math.radians(lat), math.radians(glat)
            h = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
                 * math.sin((math.radians(glon) - math.radians(lon)) / 2) ** 2)
            d = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
            if d <= max_km:
                cands.append((d, pid))
        best[(lat, lon)] = min(cands)[1] if cands else None
    return best


@pytest.mark.parametrize("max_km", [1.0, 25.0])
def test_nearest_place_equals_brute_force(spark, max_km):
    rnd = random.Random(7)
    gaz = []
    for i in range(300):
        lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        gaz.append((i, i, f"p{i}", lat, lon, None, None))
    gaz += [(1000, 300, "pole", 89.999, 10.0, None, None), (1001, 301, "dateline", 0.0, 179.999, None, None),
            (1002, 302, "twin", 0.0, 179.999, None, None), (1003, 303, "nowhere", None, None, None, None)]
    points = [(g[3] + rnd.uniform(-0.005, 0.005), g[4] + rnd.uniform(-0.005, 0.005)) for g in gaz[:200]]
    points += [(89.9995, -170.0), (0.0, -179.9995), (10.0, 10.0)]
    pts = spark.createDataFrame(points, "lat double, lon double")
    got = {(r.lat, r.lon): r.place_id
           for r in reverse_geocode(pts, spark.createDataFrame(gaz, GAZ), max_km).collect()}
    assert got == _brute_nearest(points, gaz, max_km)


def test_keyed_nearest_place_equals_brute_force(spark):
    rnd = random.Random(11)
    gaz = [(i, i, f"p{i}", rnd.uniform(51.0, 52.0), rnd.uniform(-1.0, 1.0), None, f"c{i}") for i in range(400)]
    gaz.append((999, 400, "none", None, 0.0, None, None))
    points = [(k, rnd.uniform(51.0, 52.0), rnd.uniform(-1.0, 1.0)) for k in range(300)]
    points += [(300, None, 0.5), (301, 51.5, None)]
    pts = spark.createDataFrame(points, "row_index bigint, lat double, lon double")
    out = reverse_geocode(pts, spark.createDataFrame(gaz, GAZ), 2.0).collect()
    assert len(out) == len(points)
    want = _brute_nearest([(p[1], p[2]) for p in points[:300]], gaz, 2.0)
    got = {r.row_index: r.place_id for r in out}
    assert {k: got[k] for k in range(300)} == {k: want[(points[k][1], points[k][2])] for k in range(300)}
    assert got[300] is None and got[301] is None


def test_nearest_place_plan_has_no_cartesian_product(spark):
    g = spark.createDataFrame([(1, 0, "A", 51.5, -0.12, None, None)], GAZ)
    pts = spark.createDataFrame([(51.5, -0.12)], "lat double, lon double")
    plan = reverse_geocode(pts, g, 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_split_is_disjoint_complete_and_stable(spark):
    docs = spark.range(0, 5000).withColumnRenamed("id", "doc_id")
    a = lb.split_train_test(docs).collect()
    b = lb.split_train_test(docs.repartition(7)).collect()
    assert {(r.doc_id, r.is_test) for r in a} == {(r.doc_id, r.is_test) for r in b}
    share = sum(r.is_test for r in a) / len(a)
    assert 0.30 < share < 0.36


def test_labels_resolve_repeats_and_conflicts(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, None), (4, 0)]
    out = {r.doc_id: (r.label, r.copies) for r in
           lb.agreed_labels(spark.createDataFrame(rows, "doc_id bigint, b int")).collect()}
    assert out == {1: (1, 2), 4: (0, 1)}


def _numpy_gnb(x, y):
    eps = 1e-9 * np.var(x, axis=0).max()
    params = {}
    for c in (0, 1):
        xc = x[y == c]
        params[c] = (len(xc) / len(x), xc.mean(axis=0), xc.var(axis=0) + eps)

    def predict(v):
        s = {c: math.log(p) - 0.5 * np.sum(np.log(var) + (v - m) ** 2 / var) for c, (p, m, var) in params.items()}
        return 1 if s[1] > s[0] else 0
    return predict


def test_naive_bayes_matches_closed_form(spark):
    rnd = np.random.default_rng(3)
    x = (rnd.random((400, 6)) < [0.1, 0.5, 0.3, 0.05, 0.7, 0.2]).astype(int)
    y = ((x[:, 0] + x[:, 3] + rnd.integers(0, 2, 400)) > 1).astype(int)
    train = spark.createDataFrame([(list(map(int, r)), int(c)) for r, c in zip(x, y)],
                                  "features array<int>, label int")
    model = fit_naive_bayes(train, 6)
    predict = _numpy_gnb(x, y)
    got = [r[0] for r in train.select(model.predict("features")).collect()]
    assert got == [predict(r) for r in x]


def test_one_class_training_is_rejected(spark):
    train = spark.createDataFrame([([1, 0], 1), ([0, 1], 1)], "features array<int>, label int")
    with pytest.raises(OneClassError):
        fit_naive_bayes(train, 2)


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("k")).repartition(9)
    out = with_row_index(df, [F.desc("k"), F.asc("id")]).collect()
    ranked = sorted(out, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(3000))
    assert [(r.k, r.id) for r in ranked] == sorted([(r.k, r.id) for r in out], key=lambda t: (-t[0], t[1]))


def test_top_k_keeps_k(spark):
    df = spark.range(0, 100).withColumn("v", F.col("id") % 10)
    out = top_k(df, [F.desc("v"), F.asc("id")], 5).orderBy("rank").collect()
    assert [r.id for r in out] == [9, 19, 29, 39, 49] and [r["rank"] for r in out] == [0, 1, 2, 3, 4]


def test_dedupe_keeps_first_copy(spark):
    rows = [(3, "A", "x"), (1, "A", "y"), (2, "B", "z")]
    out = {r.accident_index: (r.row_index, r.other, r.copies) for r in
           acc.dedupe_accidents(spark.createDataFrame(rows, "row_index bigint, accident_index string, other string")).collect()}
    assert out == {"A": (1, "y", 2), "B": (2, "z", 1)}


def test_latest_copy_wins_and_merge_is_order_free(spark):
    schema = "post_id bigint, collected_at string, favorite_count int, retweet_count int, text string"
    rows = [(1, "2015-01-01 00:00:00", 1, 0, "old"), (1, "2015-01-02 00:00:00", 0, 0, "low"),
            (1, "2015-01-02 00:00:00", 3, 0, "new"), (2, "2015-01-01 00:00:00", 0, 0, "only")]
    df = spark.createDataFrame(rows, schema).withColumn("collected_at", F.col("collected_at").cast("timestamp"))
    a = {r.post_id: (r.text, r.copies) for r in ps.latest_copy(df).collect()}
    b = {r.post_id: (r.text, r.copies) for r in ps.latest_copy(df.repartition(3).orderBy(F.rand(1))).collect()}
    assert a == b == {1: ("new", 3), 2: ("only", 1)}


def test_dictionary_filter_keeps_order_repeats_and_empty_documents(spark):
    docs = spark.createDataFrame([(1, ["road", "x", "road", "Road"]), (2, ["x"]), (3, [])],
                                 "doc_id bigint, tokens array<string>")
    words = spark.createDataFrame([("road",), ("road",), ("Road",)], "word string")
    out = {r.doc_id: r.tokens for r in keep_dictionary_words(docs, words).collect()}
    assert out == {1: ["road", "road", "Road"], 2: [], 3: []}


def test_large_dictionary_keeps_rows_that_share_a_key_apart(spark):
    docs = spark.createDataFrame([(1, ["road", "w7", "x"]), (1, ["lane"]), (2, None)], "doc_id bigint, tokens array<string>")
    words = spark.range(200_000).select(F.concat(F.lit("w"), "id").alias("word")).union(
        spark.createDataFrame([("road",), ("lane",)], "word string"))
    out = sorted((r.doc_id, r.tokens) for r in keep_dictionary_words(docs, words).collect())
    assert out == [(1, ["lane"]), (1, ["road", "w7"]), (2, [])]


def test_fused_and_trailing_archive_records_are_broken(spark):
    from roadwatch.operators.archive import parsed
    post = '{"id": 1, "text": "a"}'
    lines = spark.createDataFrame([(post,), (post + post,), (post + " junk",), (" ",), (post[:9],)], "line string")
    assert [r.kind for r in parsed(lines.coalesce(1)).select("line", "kind").collect()].count("broken") == 3


def test_search_range_is_half_open(spark):
    rows = [(1, "2014-12-24 00:00:00"), (2, "2015-01-02 00:00:00"), (3, "2014-12-31 12:00:00")]
    df = spark.createDataFrame(rows, "post_id bigint, created_at string").withColumn(
        "created_at", F.col("created_at").cast("timestamp"))
    kept = sorted(r.post_id for r in ps.within_dates(df, "2014-12-24 00:00:00", "2015-01-02 00:00:00").collect())
    assert kept == [1, 3]


def test_radius_filter_uses_haversine(spark):
    df = spark.createDataFrame([(51.5072, -0.1276), (51.6, -0.1276), (52.5, -0.1276)], "lat double, lon double")
    out = ps.within_radius(df, 51.5072, -0.1276, 10.0).collect()
    assert sorted(round(r.lat, 4) for r in out) == [51.5072, 51.6]
    assert all(abs(r.distance_miles - spark.range(1).select(
        haversine(F.lit(51.5072), F.lit(-0.1276), F.lit(r.lat), F.lit(r.lon), 3958.8)).first()[0]) < 1e-9 for r in out)


def test_merging_a_batch_equals_upserting_everything(spark):
    schema = "post_id bigint, collected_at string, favorite_count int, retweet_count int, text string"
    first = [(1, "2015-01-01 00:00:00", 1, 0, "a"), (2, "2015-01-01 00:00:00", 0, 0, "b")]
    second = [(1, "2015-01-03 00:00:00", 0, 0, "a2"), (3, "2015-01-02 00:00:00", 0, 0, "c"),
              (2, "2015-01-01 00:00:00", 0, 0, "b")]
    cast = lambda rows: spark.createDataFrame(rows, schema).withColumn("collected_at", F.col("collected_at").cast("timestamp"))
    merged = ps.merge_posts(ps.latest_copy(cast(first)), cast(second))
    whole = ps.latest_copy(cast(first + second))
    rows = lambda df: sorted((r.post_id, r.text, r.copies) for r in df.collect())
    assert rows(merged) == rows(whole) == [(1, "a2", 2), (2, "b", 2), (3, "c", 1)]


def test_texts_are_parsed_once(spark):
    from roadwatch.operators import archive, posts
    lines = spark.createDataFrame([("a", 0, "{}")], "path string, line_no bigint, line string")
    tagged = spark.createDataFrame([(1, "{}")], "post_id bigint, geo string")
    for df, parses in [(archive.flatten_posts(lines), 2), (archive.broken_lines(lines), 2), (posts.located(tagged), 1)]:
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == parses


def test_map_points_are_numbered_from_stored_rows(spark, sf0001, monkeypatch):
    from roadwatch.plans import text_jobs
    numbered, number = [], text_jobs.with_row_index
    monkeypatch.setattr(text_jobs, "with_row_index", lambda df, *args: numbered.append(df) or number(df, *args))
    points = text_jobs.incident_post_map_points(spark, sf0001).collect()
    assert sorted(p.sno for p in points) == list(range(numbered[0].count()))
    # Sorting reads its input twice, so posts must have been scored before.
    assert "Generate" not in numbered[0]._jdf.queryExecution().optimizedPlan().toString()
