"""Incidents, collisions, trends and stored tables against plain versions.
All posts, collisions and archive lines are made up for the tests."""

import json
import math
import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import archive, components, incidents, places
from roadwatch.operators.accidents import calendar_year
from roadwatch.operators.posts import latest_copy
from roadwatch.plans import stored_jobs, text_jobs
from roadwatch.session import kept

START = datetime(2015, 1, 5, 12)
REPORT = "post_id bigint, user_id bigint, created_at timestamp, lat double, lon double"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_groups_of_chains_and_pairs(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(59)] + [(100, 101), (103, 102), (104, 104)]
    found = {r.member: r.group for r in components.linked_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**{i: 0 for i in range(60)}, 100: 100, 101: 100, 102: 102, 103: 102, 104: 104}


def test_links_left_shrink_with_every_round(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        table = kept(df, name)
        sizes.append(table.count())
        return table
    monkeypatch.setattr(components, "kept", counted)
    side = 40  # a square of points, each linked to the next in its row and column
    links = [(i, j) for i in range(side * side) for j in (i + 1, i + side) if j < side * side and (j % side or j == i + side)]
    found = components.linked_groups(spark.createDataFrame(links, "a int, b int"))
    assert {r.group for r in found.collect()} == {0}
    assert sum(sizes) < 6 * sizes[0]


def test_collisions_are_not_gathered_in_the_driver(spark):
    reports = spark.createDataFrame([(1, START, 40.7, -74.0)], "post_id bigint, created_at timestamp, lat double, lon double")
    collisions = spark.createDataFrame([(5, START.date(), "7:00", 40.7, -74.0)],
                                       "collision_id bigint, crash_date date, crash_time string, latitude double, longitude double")
    matched = incidents.match_collisions(kept(reports, "reports"), kept(collisions, "collisions"))
    assert "Broadcast" not in matched._jdf.queryExecution().executedPlan().toString()
    assert [r.collision_id for r in matched.collect()] == [5]


def test_incidents_match_all_pairs(spark):
    rng = random.Random(7)
    rows = [(i, rng.randrange(40), START + timedelta(seconds=rng.randrange(6 * 3600)),
             40.7 + rng.random() * 0.05, -74 + rng.random() * 0.05) for i in range(220)]
    rows += [(300 + i, i, START + timedelta(minutes=i), 40.9, -73.9) for i in range(90)]  # one venue, a chain in time
    rows += [(400, 1, START, 41.0, -73.0), (401, 2, START + timedelta(minutes=30), 41.0, -73.0),  # exactly at the limit
             (402, 3, START + timedelta(minutes=60, seconds=1), 41.0, -73.0), (400, 1, START, 42.0, -72.0)]  # one post, two places
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            near = abs(a[2] - b[2]) <= timedelta(minutes=30) and km(a[3:], b[3:]) <= 0.5
            if (a[0] == b[0] or near) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    expected = set()
    for g in set(group):
        own = [r for r, h in zip(rows, group) if h == g]
        first = min(own, key=lambda r: (r[2], r[0], r[3], r[4]))
        expected.add((min(r[0] for r in own), first[2], max(r[2] for r in own), first[3], first[4],
                      len({r[0] for r in own}), len({r[1] for r in own})))
    reports = spark.createDataFrame(rows + rows[:30], REPORT)
    assert {tuple(r) for r in incidents.incidents(reports).collect()} == expected
    assert incidents.incidents(reports.limit(0)).count() == 0


def test_a_busy_venue_makes_one_link_per_post(spark):
    reports = spark.range(5000).select(F.col("id").alias("post_id"), F.timestamp_seconds(F.lit(1420000000) + F.col("id") % 3600).alias("created_at"),
                                       F.lit(40.7).alias("lat"), F.lit(-74.0).alias("lon"))
    assert incidents.same_incident_links(reports).count() < 5020


def test_a_crowd_on_a_street_makes_few_links(spark):
    # 600 places along 1.1 km, all reported within a quarter of an hour.
    reports = spark.range(600).select(F.col("id").alias("post_id"), F.timestamp_seconds(F.lit(1420000200) + F.col("id")).alias("created_at"),
                                      (F.lit(40.7) + F.col("id") % 600 / 60000).alias("lat"), F.lit(-74.0).alias("lon"))
    links = kept(incidents.same_incident_links(reports), "links")
    assert links.count() < 3 * 600
    assert {r.group for r in components.linked_groups(links).collect()} == {0}


def test_a_report_stands_in_few_blocks(spark):
    limit = 30 * 60
    spots = spark.range(2000).select("id", (F.rand(1) * 0.4 + 40.5).alias("lat"), (F.rand(2) * 0.5 - 74.2).alias("lon"),
                                     (F.rand(3) * 1e6).cast("bigint").alias("at"))
    reached = incidents.in_reached_blocks(spots, "lat", "lon", F.col("at") - limit, F.col("at") + limit, 0.5, limit)
    own = spots.select("id", *incidents.own_block("lat", "lon", F.col("at"), 0.5, limit))
    assert reached.count() < 12 * 2000
    assert reached.join(own, ["id", *incidents.BLOCK]).count() == 2000


def test_collisions_match_within_both_limits(spark):
    posts = [(1, datetime(2015, 1, 5, 17), 40.7, -74.0), (1, datetime(2015, 1, 5, 17), 40.7, -74.0),
             (2, datetime(2015, 1, 6, 4, 30), 40.8, -74.0), (3, datetime(2015, 7, 1, 16), 40.9, -74.0)]
    day = date(2015, 1, 5)
    crashes = [(11, day, "11:00", 40.7, -74.0), (10, day, "11:00", 40.7, -74.0), (9, day, "12:01", 40.7, -74.0),  # after the post
               (8, day, "10:59", 40.7, -74.0), (7, day, "24:00", 40.7, -74.0), (6, day, None, 40.7, -74.0), (5, day, "11:30", None, -74.0),
               (20, day, "23:00", 40.8, -74.0), (21, day, "23:10", 40.8089, -74.0), (22, day, "22:40", 40.8, -74.0),
               (30, date(2015, 7, 1), "11:15", 40.9, -74.0)]
    found = incidents.match_collisions(
        spark.createDataFrame(posts, "post_id bigint, created_at timestamp, lat double, lon double"),
        spark.createDataFrame(crashes, "collision_id bigint, crash_date date, crash_time string, latitude double, longitude double"))
    # New York is five hours behind in winter and four in summer.
    assert sorted((r.post_id, r.collision_id, r.minutes) for r in found.collect()) == [(1, 10, 60), (1, 10, 60), (2, 20, 30), (3, 30, 45)]
    assert found.columns == ["post_id", "created_at", "lat", "lon", "collision_id", "distance_km", "minutes"]


def test_days_of_one_side_are_kept(spark):
    reports = spark.createDataFrame([(1, 1, datetime(2015, 1, 6, 4, 59), 0.0, 0.0)] * 2 + [(2, 1, datetime(2015, 1, 6, 5), 0.0, 0.0)], REPORT)
    crashes = spark.createDataFrame([(date(2015, 1, 6), 40.7, -74.0, None), (date(2015, 1, 6), 40.7, -74.0, 2), (date(2015, 2, 1), 40.7, -74.0, 1),
                                     (date(2015, 2, 1), 40.9176, -74.0, 9), (date(2015, 2, 1), None, None, 9)],
                                    "crash_date date, latitude double, longitude double, persons_injured int")
    assert sorted(map(tuple, incidents.daily_comparison(reports, crashes).collect())) == [
        (date(2015, 1, 5), 2, 1, 0, 0), (date(2015, 1, 6), 1, 1, 2, 2), (date(2015, 2, 1), 0, 0, 1, 1)]


def test_quiet_years_count_as_zero(spark):
    rows = [("A", "01/02/2005"), ("A", "2005-02-01"), ("A", "05/05/2009"), ("B", "01/01/2007"), (None, "31/12/2007"),
            ("B", "31/02/2008"), ("B", "2008"), ("B", None), ("B", "1/1/2008")]
    placed = spark.createDataFrame(rows, "place string, date string").select("place", calendar_year().alias("year"))
    found = {(r.place, r.year): (r.accidents, r.change) for r in places.yearly_trend(placed).collect()}
    assert found == {("A", 2005): (2, None), ("A", 2007): (0, -2), ("A", 2009): (1, 1), ("B", 2005): (0, None), ("B", 2007): (1, 1),
                     ("B", 2009): (0, -1), (None, 2005): (0, None), (None, 2007): (1, 1), (None, 2009): (0, -1)}
    assert places.yearly_trend(placed.limit(0)).count() == 0


def test_weekly_merges_hold_the_latest_copies(spark, scratch):
    rng = random.Random(3)
    rows = [(i % 25, START + timedelta(days=rng.randrange(30)), rng.randrange(5), 0, f"t{i}") for i in range(60)]
    posts = spark.createDataFrame(rows, "post_id bigint, collected_at timestamp, favorite_count int, retweet_count int, text string").cache()
    first = stored_jobs.merge_collected_posts(spark, posts, scratch).collect()
    table = stored_jobs.post_table(spark, scratch, "post_id bigint, collected_at timestamp, favorite_count int, retweet_count int, text string")
    once = sorted(table.read().collect())
    assert once == sorted(latest_copy(posts).collect()) and len(once) == 25
    assert sum(r["rows"] for r in first) == 60 and first[-1].stored == sum(r.added for r in first) == 25
    assert stored_jobs.merge_collected_posts(spark, posts, scratch).collect() == first  # merged before: nothing changes
    assert sorted(table.read().collect()) == once
    table.fold()
    assert sorted(table.read().collect()) == once and table.version().changes == ()


def test_an_interrupted_merge_is_not_seen(spark, scratch, monkeypatch):
    table = stored_jobs.post_table(spark, scratch, "post_id bigint, collected_at timestamp, favorite_count int, retweet_count int")
    batch = spark.createDataFrame([(1, START, 0, 0, 1)], "post_id bigint, collected_at timestamp, favorite_count int, retweet_count int, copies bigint")
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_commit", lambda version: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge("a", batch)
    assert table.read().count() == 0
    assert table.merge("a", batch)["stored"] == 1 and table.read().first().copies == 1


def _line(post_id):
    return json.dumps({"id": post_id, "text": f"post {post_id}", "timestamp_ms": "1498900000000"})


def test_withdrawn_posts_never_return(spark, scratch, monkeypatch):
    notice = json.dumps({"delete": {"status": {"id": 2}}}), json.dumps({"delete": {"status": {"id": 9}}})
    hours = {"00": [_line(1), _line(2), "broken"], "01": [notice[0], notice[1], _line(3)], "02": [_line(2), _line(9), _line(1)], "03": [""]}
    lines = spark.createDataFrame([(f"s/2017/07/01/{h}/a.json", i, text) for h, own in hours.items() for i, text in enumerate(own)]
                                  + [("s/2017/07/01/final.json", 0, _line(77))], "path string, line_no bigint, line string")
    monkeypatch.setattr(stored_jobs.MergedTable.__init__, "__defaults__", ("true", 2))  # fold after every second change
    report = [tuple(r) for r in stored_jobs.merge_archive_hours(spark, lines, scratch).collect()]
    assert report == [("00", 2, 0, 2), ("01", 1, 1, 2), ("02", 0, 0, 2), ("03", 0, 0, 2)]
    assert {r.post_id: r.copies for r in stored_jobs.archive_table(spark, scratch).read().collect()} == {1: 2, 3: 1}


def test_only_whole_records_are_posts(spark):
    good, junk = _line(1), ["]", "] junk [", "}", ",", " 5", '], "x": [']
    lines = spark.createDataFrame([("p", i, good + j) for i, j in enumerate(["", " ", *junk])], "path string, line_no bigint, line string")
    assert {r.line_no for r in archive.flatten_posts(lines).collect()} == {0, 1}


def test_a_saved_model_scores_without_training_tables(spark, sf0001, scratch):
    folder, model = os.path.join(scratch, "tables"), os.path.join(scratch, "model")
    os.makedirs(folder)
    for name in ("posts", "stop_words"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(FileNotFoundError, match="model"):
        text_jobs.score_posts(spark, folder, model)
    expected = sorted(text_jobs.score_posts_with_saved_model(spark, sf0001, model).collect())
    assert sorted(text_jobs.score_posts(spark, folder, model).collect()) == expected
    assert sorted((r.post_id, r.prediction) for r in expected) == sorted(map(tuple, text_jobs.classify_posts(spark, sf0001).collect()))
