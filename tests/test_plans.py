"""Physical plans: no Python in the row path, pushed filters, pruned scans."""

from roadwatch.plans import accident_jobs, geocode_jobs, post_jobs, text_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranked_places_run_without_python_or_cartesian_products(spark, sf0001):
    plan = _plan(accident_jobs.ranked_places(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan


def test_classifier_scoring_stays_in_the_jvm(spark, sf0001):
    plan = _plan(text_jobs.classify_posts(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_filter_reaches_the_scan_and_columns_are_pruned(spark, sf0001):
    plan = _plan(post_jobs.posts_in_date_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<post_id:bigint,created_at:timestamp,collected_at:timestamp,text:string>" in plan


def test_reverse_geocoding_is_an_equi_join(spark, sf0001):
    plan = _plan(geocode_jobs.reverse_geocode_accidents(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_post_geocoding_reads_posts_once_and_never_joins_back(spark, sf0001):
    plan = _plan(geocode_jobs.reverse_geocode_posts(spark, sf0001))
    assert plan.count("posts.parquet") == 1 and plan.count("Join") == 1


def test_accident_copies_are_found_in_one_scan(spark, sf0001):
    df = accident_jobs.dedupe_accidents(spark, sf0001)
    assert _plan(df).count("FileScan") == 1 and len(df.columns) == 20
