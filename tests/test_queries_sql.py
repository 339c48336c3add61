"""Every job with SQL stating its result matches DuckDB over the same tables."""

import pytest

from comparison import compare
from roadwatch.plans import accident_jobs, archive_jobs, geocode_jobs, incident_jobs, post_jobs, text_jobs
from roadwatch.plans.sql import query_sql

MODULES = [accident_jobs, archive_jobs, geocode_jobs, incident_jobs, post_jobs, text_jobs]


def _job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(n for n in query_sql() if _job(n) is not None)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf001, name):
    ok, message = compare(_job(name)(spark, sf001), sf001, query_sql()[name])
    assert ok, message
