"""Accident clusters, risk factors, telling words and place mentions against
plain versions.  All accidents, posts and places are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from roadwatch.operators import hotspots, labels, mentions, risk
from roadwatch.plans import text_jobs
from test_incidents import km

ACCIDENT = "row_index bigint, lat double, lon double, accident_severity int, casualties int"


def plain_clusters(rows, limit, least):
    placed = [r for r in rows if r[1] is not None and r[2] is not None]
    near = {a[0]: [b[0] for b in placed if km(a[1:3], b[1:3]) <= limit] for a in placed}
    by_id = {r[0]: r for r in placed}
    dense, seen, found = {i for i, others in near.items() if len(others) >= least}, set(), set()
    for start in sorted(dense):
        if start in seen:
            continue
        core, todo = {start}, [start]
        while todo:
            for other in near[todo.pop()]:
                if other in dense and other not in core:
                    core.add(other)
                    todo.append(other)
        seen |= core
        own = [by_id[i] for i in {other for i in core for other in near[i]}]
        found.add((start, len(own), len(core), sum(r[3] == 1 for r in own), sum(r[4] or 0 for r in own),
                   round(sum(by_id[i][1] for i in core) / len(core), 9), round(sum(by_id[i][2] for i in core) / len(core), 9)))
    return found


def test_clusters_match_all_pairs(spark):
    rng = random.Random(11)
    spots = [(51.5 + rng.random() * 0.02, -0.1 + rng.random() * 0.03) for _ in range(500)]
    spots += [(51.6 + i * 0.0004, -0.1 + rng.random() * 0.0005) for i in range(120)]  # along a road
    for lat in (51.7, 51.70275):  # two crowds with single points that only just join them
        spots += [(lat + rng.random() * 0.0003, -0.1 + rng.random() * 0.0003) for _ in range(40)]
    spots += [(51.7012, -0.1)] + [(51.8, 0.2)] * 9 + [(51.8015, 0.2)] * 2 + [(51.9, 0.3)] * 25 + [(None, 0.3), (51.9, None)]
    rng.shuffle(spots)
    rows = [(i, lat, lon, rng.randint(1, 3), rng.choice([None, 1, 2])) for i, (lat, lon) in enumerate(spots)]
    frame = spark.createDataFrame(rows, ACCIDENT)
    for limit, least in ((0.2, 10), (0.15, 4), (0.08, 3)):
        got = {(*tuple(r)[:5], round(r.lat, 9), round(r.lon, 9)) for r in hotspots.accident_clusters(frame, limit, least).collect()}
        assert got == plain_clusters(rows, limit, least)
    assert hotspots.accident_clusters(frame.limit(0)).count() == 0


def test_odds_match_a_plain_fit(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        a, b = rng.randint(1, 4), rng.choice([None, 5, 6])
        rows.append((a, b, 1 + (rng.random() > 0.1 + 0.15 * (a == 2) + 0.3 * (b == 6)) * 2))
    rows.append((9, 5, 1))  # a value seen once, always severe
    found = risk.severity_odds(spark.createDataFrame(rows, "a int, b int, accident_severity int"), ("a", "b")).collect()
    names = [("a", v) for v in (1, 2, 3, 4, 9)] + [("b", v) for v in (None, 5, 6)]
    x = np.array([[1.0] + [float((r[0] if f == "a" else r[1]) == v) for f, v in names] for r in rows])
    y, w, pull = np.array([float(r[2] < 3) for r in rows]), np.zeros(9), np.diag([0.0] + [1.0] * 8)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - y) + pull @ w)
    assert {(r.factor, r.value): r.odds_ratio for r in found} == pytest.approx(dict(zip(names, np.exp(w[1:]))), rel=1e-8)
    assert {(r.factor, r.value): (r.accidents, r.severe) for r in found} == {
        n: (int(x[:, i].sum()), int(x[:, i] @ y)) for i, n in enumerate(names, 1)}
    with pytest.raises(ValueError, match="severe"):
        risk.severity_odds(spark.createDataFrame([(1, 1, 3)], "a int, b int, accident_severity int"), ("a", "b"))


def test_telling_words(spark):
    docs = spark.createDataFrame([(["crash", "crash", "m"], 1), (["crash", "road"], 1), (["road", "tea"], 0), (["tea"], 0), ([], 0)],
                                 "tokens array<string>, label int")
    found = [tuple(r) for r in labels.telling_words(docs, 3).collect()]
    assert [r[:4] for r in found] == [(0, "crash", 2, 2), (1, "m", 1, 1), (2, "road", 2, 1)]
    assert found[0][4] == pytest.approx(5) and found[1][4] == pytest.approx(5 * 9 / (1 * 4 * 2 * 3))
    with pytest.raises(ValueError, match="both labels"):
        labels.telling_words(docs.filter("label = 0"), 3)


def test_learned_words_replace_the_given_list(spark, sf0001, scratch):
    words = [r.word for r in text_jobs.learn_feature_words(spark, sf0001, scratch).orderBy("position").collect()]
    assert list(text_jobs.text_inputs(spark, sf0001, scratch).vocabulary.words) == words
    assert text_jobs.train_incident_classifier(spark, sf0001, scratch).first().test_rows > 0
    with pytest.raises(FileNotFoundError, match="feature words"):
        text_jobs.label_corpus(spark, sf0001, scratch + "/none")


def test_places_named_match_a_plain_search(spark):
    places = [(1, "York", 1.0, 1.0, 5), (2, "New York", 2.0, 2.0, 9), (3, "new-york", 3.0, 3.0, 9), (4, "York Road", 4.0, 4.0, 0), (5, "!!", 5.0, 5.0, 1),
              (6, "Zürich", 6.0, 6.0, 1), (7, "St. Mary's", 7.0, 7.0, 1), (8, "Nowhere", None, 8.0, 1), (9, "M25", 9.0, 9.0, 1), (10, "York New York", 1.5, 1.0, 0)]
    gazetteer = spark.createDataFrame(places, "place_id bigint, name string, latitude double, longitude double, population bigint")
    texts = ["NEW YORK road, york!", "york", "Yorkshire new", "zürich and ZÜRICH; st mary s", "nowhere m25", "new  york\nnew york road", None, "", "york new york new york"]
    rows = list(enumerate(texts)) + [(1, "york"), (1, "m 25 M25")]

    def split(text):
        return re.findall(r"[^\W_]+", (text or "").lower())
    names = {}
    for place_id, name, lat, _, population in places:
        if lat is not None and split(name):
            names.setdefault(tuple(split(name)), []).append((-population, place_id))
    expected = set()
    for post_id, text in rows:
        w = split(text)
        spans = [(s, s + len(n), n) for n in names for s in range(len(w)) if tuple(w[s:s + len(n)]) == n]
        expected |= {(post_id, min(names[n])[1], len(names[n])) for s, e, n in spans
                     if not any(a <= s and e <= b and b - a > e - s for a, b, _ in spans)}
    found = mentions.places_named(spark.createDataFrame(rows, "post_id bigint, text string"), gazetteer).collect()
    assert sorted((r.post_id, r.place_id, r.candidates) for r in found) == sorted(expected)
    assert math.isclose(next(r.lat for r in found if r.place_id == 2), 2.0)
