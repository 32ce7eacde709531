"""Jobs without an exact SQL statement: checked against exact values, their
sections, brute force or held-out accuracy."""

import datetime as dt
import math

from crmlens import jobs
from tests.compare import duck


def test_approx_distinct_phones_within_five_percent(spark, sf001):
    got = {r.campaign_name: (r.rows, r.phones_approx) for r in jobs.approx_distinct_handout_phones(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT campaign_name, COUNT(*), COUNT(DISTINCT NULLIF(phone, '')) FROM handouts GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for name, rows, distinct in exact:
        r, approx = got[name]
        assert r == rows and approx <= rows
        assert abs(approx - distinct) <= 0.05 * distinct + 1e-9


def test_percentile_medians_within_allowed_error(spark, sf001):
    got = {(r.camp_level2, r.level): (r.n, r.median_hours) for r in jobs.funnel_milestone_percentiles(spark, sf001).collect()}
    milestones = jobs.deal_funnel_milestones(spark, sf001).dropDuplicates(["id"])
    rows = milestones.select("id", "camp_level2", "date_create", *[f"l{k}" for k in range(1, 9)]).collect()
    values = {}
    for r in rows:
        start = r.date_create
        for k in range(1, 9):
            t = r[f"l{k}"]
            if t is not None:
                hours = (t - dt.datetime(start.year, start.month, start.day)).total_seconds() / 3600
                values.setdefault((r.camp_level2, k), []).append(hours)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n, median = got[key]
        assert n == len(vals)
        lower = vals[math.ceil(n / 2) - 1]
        ranks = [i for i, v in enumerate(vals, 1) if abs(v - median) < 1e-6]
        close_rank = any(abs(i - math.ceil(n / 2)) <= 0.01 * n for i in ranks)
        assert abs(median - lower) <= 0.01 * abs(lower) + 1e-9 or close_rank


def test_conversion_report_agrees_with_sections(spark, sf001):
    rep = jobs.conversion_report(spark, sf001)
    weekly = {(str(r.week_start), "l8"): float(r.l8) for r in jobs.weekly_conversion(spark, sf001).collect()}
    got = {(r.row_key, r.column): r.value for r in rep.where("section = 'weekly' AND column = 'l8'").collect()}
    assert got == weekly
    camps = {r.campaign_name: r.tlc for r in jobs.campaign_conversion(spark, sf001).collect()}
    rows = {r.row_key: r.value for r in rep.where("section = 'campaigns' AND column = 'tlc'").collect()}
    assert rows == camps
    cells = rep.where("section = 'conversion_matrix'").count()
    assert cells == jobs.conversion_grid(spark, sf001).count()
    verdict = rep.where("section = 'conclusion' AND column = 'verdict'").first().cell
    assert verdict == jobs.mix_correlation(spark, sf001).first().verdict


def test_stage_durations_against_brute_force(spark, sf001):
    got = {(r.camp_level2, r.from_level): r for r in jobs.deal_stage_durations(spark, sf001).collect()}
    rows = jobs.deal_funnel_milestones(spark, sf001).dropDuplicates(["id"]).collect()
    values = {}
    for r in rows:
        for k in range(1, 8):
            a, b = r[f"l{k}"], r[f"l{k + 1}"]
            if a is not None and b is not None:
                values.setdefault((r.camp_level2, k), []).append((b - a).total_seconds() / 3600)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        g = got[key]
        assert g.deals == len(vals)
        assert abs(g.mean_hours - sum(vals) / len(vals)) < 1e-6
        lower = vals[math.ceil(len(vals) / 2) - 1]
        ranks = [i for i, v in enumerate(vals, 1) if abs(v - g.median_hours) < 1e-6]
        assert abs(g.median_hours - lower) <= 0.01 * abs(lower) + 1e-9 or any(
            abs(i - math.ceil(len(vals) / 2)) <= 0.01 * len(vals) for i in ranks
        )
