"""Every job with reference SQL returns the same multiset of rows as the SQL."""

import pytest

from crmlens import jobs
from crmlens.plans import reference_sql, reference_sql_names
from tests.compare import assert_same, duck

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), reference_sql(name))
