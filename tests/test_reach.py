"""Distinct phones from stored summaries against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmlens import jobs
from crmlens.plans import reach
from crmlens.sources.tables import read_table
from tests.compare import duck


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_periods_are_near_the_exact_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = duck(path).sql("""
        WITH h AS (SELECT campaign_name, date_trunc('month', ngay_chia)::DATE AS m, nullif(phone, '') AS p FROM handouts WHERE ngay_chia IS NOT NULL),
        months AS (SELECT DISTINCT campaign_name, m AS month FROM h)
        SELECT t.campaign_name, month, count(*) FILTER (WHERE m = month),
               count(DISTINCT p) FILTER (WHERE m = month), count(DISTINCT p) FILTER (WHERE m > month - INTERVAL 3 MONTH), count(DISTINCT p)
        FROM months t JOIN h ON h.campaign_name IS NOT DISTINCT FROM t.campaign_name AND m <= month AND m > month - INTERVAL 12 MONTH
        GROUP BY ALL
    """).fetchall()
    found = {(r.campaign_name, r.month): tuple(r)[2:] for r in jobs.campaign_reach_periods(spark, path).collect()}
    assert found.keys() == {row[:2] for row in want}
    for name, month, rows, *phones in want:
        assert found[name, month][0] == rows
        assert all(map(close, found[name, month][1:], phones))


def test_any_period_is_answered_from_the_summaries(spark, sf001):
    handouts = read_table(spark, sf001, "handouts")
    daily = reach.daily_reach(handouts.unionByName(handouts)).checkpoint()
    for first, last in ((dt.date(2024, 3, 5), dt.date(2024, 3, 5)), (dt.date(2024, 2, 11), dt.date(2025, 6, 2))):
        given = handouts.where(F.to_date("ngay_chia").between(first, last))
        want = {r[0]: r[1:] for r in given.groupBy("campaign_name").agg(F.count("*"), F.count_distinct(F.nullif("phone", F.lit("")))).collect()}
        found = {r.campaign_name: (r.rows, r.phones) for r in reach.reach_between(daily, first, last).collect()}
        assert found.keys() == want.keys()
        assert all(found[name][0] == 2 * rows and close(found[name][1], phones) for name, (rows, phones) in want.items())
