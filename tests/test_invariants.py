"""Laws that hold whatever the data: row counts, monotone milestones, shares,
partitioning independence and plan shape."""

import pytest
from pyspark.sql import functions as F

from crmlens import jobs
from crmlens.plans import assignment, funnel, purchases, report
from crmlens.sources.tables import CrmTables
from tests.compare import normalised, spark_rows


def test_assignment_keeps_every_sheet_row(spark, odd):
    t = CrmTables(spark, odd)
    assert jobs.assign_campaigns(spark, odd).count() == t.phone_list.count()


def test_milestones_are_monotone(spark, sf001):
    df = jobs.deal_funnel_milestones(spark, sf001)
    broken = None
    for k in range(1, 8):
        cond = F.col(f"l{k}").isNotNull() & F.col(f"l{k + 1}").isNotNull() & (F.col(f"l{k}") > F.col(f"l{k + 1}"))
        broken = cond if broken is None else broken | cond
    assert df.where(broken).count() == 0
    # A later level is never reached without the earlier ones.
    gaps = df.where(F.col("l8").isNotNull() & F.col("l1").isNull()).count()
    assert gaps == 0


def test_mix_shares_sum_to_100_per_week(spark, sf001):
    sums = jobs.campaign_mix_shares(spark, sf001).groupBy("week_start").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0


def test_cohort_conversions_are_nested(spark, sf001):
    df = jobs.cohort_conversion(spark, sf001)
    bad = df.where((F.col("conv_7") > F.col("conv_14")) | (F.col("conv_14") > F.col("conv_21"))
                   | (F.col("conv_21") > F.col("handouts")))
    assert bad.count() == 0


def test_reach_does_not_grow_with_level(spark, sf001):
    df = jobs.funnel_reach_by_group(spark, sf001)
    rows = sorted(spark_rows(df.select("camp_level2", "level", "deals")), key=lambda r: (str(r[0]), r[1]))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert b[2] <= a[2]


def _shuffled(t: CrmTables, n: int):
    return {name: t.table(name).repartition(n) for name in (
        "crm_stages", "deals", "contact_phones", "stage_history", "purchases", "packages", "phone_list",
        "handouts", "won_orders", "campaigns",
    )}


@pytest.mark.parametrize("n", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, odd, n):
    t = CrmTables(spark, odd)
    s = _shuffled(t, n)
    cases = [
        (funnel.latest_deal_stage(s["crm_stages"], s["deals"], s["contact_phones"], s["stage_history"]),
         jobs.latest_deal_stage(spark, odd)),
        (purchases.purchase_ranks(s["purchases"], s["packages"]), jobs.purchase_ranks(spark, odd)),
        (assignment.assign_campaigns(s["phone_list"], s["crm_stages"], s["deals"], s["contact_phones"],
                                     s["stage_history"], s["purchases"], s["packages"]),
         jobs.assign_campaigns(spark, odd)),
        (report.campaign_conversion(s["handouts"], s["won_orders"]), jobs.campaign_conversion(spark, odd)),
    ]
    for shuffled, plain in cases:
        assert normalised(spark_rows(shuffled)) == normalised(spark_rows(plain))


@pytest.mark.parametrize(
    "name",
    ["latest_deal_stage", "latest_purchase", "campaign_leads", "campaign_orders", "assign_campaigns",
     "conversion_grid", "campaign_conversion", "cohort_conversion", "deal_funnel_milestones"],
)
def test_plans_stay_in_the_jvm_without_pairing_rows(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
