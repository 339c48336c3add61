"""Properties over generated rows: totals are kept and results do not
depend on how the input is partitioned."""

from hypothesis import given, settings, strategies as st

from roadwatch.operators import accidents as acc
from roadwatch.operators import places

GAZ = ("place_id bigint, line_no bigint, name string, latitude double, longitude double, "
       "suburb string, city string")

coord = st.one_of(st.none(), st.floats(min_value=51.40, max_value=51.60, allow_nan=False))
lon = st.one_of(st.none(), st.floats(min_value=-0.30, max_value=0.10, allow_nan=False))
casualties = st.one_of(st.none(), st.integers(min_value=-1, max_value=60))
accident = st.tuples(coord, lon, casualties)
place = st.tuples(st.floats(min_value=51.40, max_value=51.60, allow_nan=False),
                  st.floats(min_value=-0.30, max_value=0.10, allow_nan=False),
                  st.sampled_from(["A", "B", "C", "D, E"]))


def _frames(spark, accidents, gazetteer):
    pts = spark.createDataFrame([(i, a, b, c) for i, (a, b, c) in enumerate(accidents)],
                                "row_index bigint, lat double, lon double, casualties int")
    gaz = spark.createDataFrame([(100 + i, i, n, a, b, None, None) for i, (a, b, n) in enumerate(gazetteer)], GAZ)
    return pts, gaz


def _ranked_rows(pts, gaz):
    placed = places.attach_place(acc.with_cells(pts), places.place_per_cell(gaz))
    return sorted((r["rank"], r.place, r.incidents, r.lat, r.lon, r.casualties) for r in places.ranked_places(placed).collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(accident, min_size=1, max_size=60), st.lists(place, min_size=1, max_size=30))
def test_ranked_places_keep_totals_and_ignore_partitioning(spark, accidents, gazetteer):
    pts, gaz = _frames(spark, accidents, gazetteer)
    rows = _ranked_rows(pts, gaz)
    assert sum(r[2] for r in rows) == len(accidents)
    assert sum(r[5] for r in rows) == sum(c for _, _, c in accidents if c is not None)
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert rows == _ranked_rows(pts.repartition(5), gaz.repartition(3))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 9)), min_size=1, max_size=40))
def test_dedupe_ignores_partitioning(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "row_index bigint, accident_index string, v int")
    a = sorted(tuple(r) for r in acc.dedupe_accidents(df).collect())
    b = sorted(tuple(r) for r in acc.dedupe_accidents(df.repartition(4)).collect())
    assert a == b and sum(r[-1] for r in a) == len(rows)
