"""The rules that decide results, on small rows built here (all values made up)."""

import datetime as dt

from pyspark.sql import functions as F

from crmlens.functions import (
    correlation_verdict,
    format_one_decimal,
    short_name,
    stage_class,
    strip_control_chars,
)
from crmlens.plans import assignment, funnel, purchases, report

D = dt.datetime
STAGES = "id bigint, category_id bigint, entity_id string, name string, status_id string, sort bigint"
DEALS = "id bigint, category_id bigint, stage_id string, contact_id bigint, date_create timestamp_ntz, uf_crm_campaign_code bigint"
PHONES = "id bigint, entity_id string, element_id bigint, type_id string, value string"
HISTORY = "id bigint, owner_id bigint, created_time timestamp_ntz, stage_id string"
PACKAGES = "id bigint, name string, type bigint, product string, product_group string, product_name_sms string, category_status bigint"
PURCHASES = "id bigint, phone string, order_date timestamp_ntz, price bigint, package_id bigint, campaign_name string"
HANDOUTS = "phone string, ngay_chia timestamp_ntz, campaign_name string"
ORDERS = "phone string, current_order_date timestamp_ntz, campaign string"


def stages(spark):
    rows = [
        (1, 11, "DEAL_STAGE_11", "L0 new", "S20", 20),
        (2, 11, "DEAL_STAGE_11", "L2 need", "S40", 40),
        (3, 11, "DEAL STAGE_11", "L5 advice", "S70", 70),
        (4, 11, "DEAL_STAGE_11", "L8 won", "S100", 100),
        (5, 11, "DEAL_STAGE_11", "Lost", "S110", 110),
        (6, 11, "SOURCE", "L5 source", "X70", 70),
        (7, 11, "deal_stage_11", "lower entity", "S40", 40),
        (8, 12, "DEAL_STAGE_12", "other funnel", "S70", 70),
    ]
    return spark.createDataFrame(rows, STAGES)


def test_stage_dimension_like_is_case_sensitive(spark):
    ids = sorted(r.id for r in funnel.stage_dimension(stages(spark)).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_milestones_jump_and_lost_stage(spark):
    deals = spark.createDataFrame([(10, 11, "S70", 100, D(2024, 1, 2, 9), None)], DEALS)
    phones = spark.createDataFrame([(1, "CONTACT", 100, "PHONE", "0911")], PHONES)
    t0, t1, t2 = D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5)
    history = spark.createDataFrame(
        [(1, 10, t0, "S20"), (2, 10, t1, "S70"), (3, 10, t2, "S110"), (4, 10, t1, "S70")], HISTORY
    )
    camps = spark.createDataFrame([], "id bigint, camp_level2 string")
    row = funnel.deal_funnel_milestones(stages(spark), deals, phones, history, camps).collect()
    assert len(row) == 1
    r = row[0]
    assert [r[f"l{k}"] for k in range(1, 9)] == [t1] * 5 + [None] * 3
    assert r.max_deal_stage_sort == 70 and r.date_create == dt.date(2024, 1, 2)


def test_newest_deal_wins_even_if_less_advanced(spark):
    deals = spark.createDataFrame(
        [
            (1, 11, "S100", 100, D(2024, 1, 1), None),
            (2, 11, "S40", 100, D(2024, 2, 1), None),
            (3, 11, "S40", 200, D(2024, 3, 1, 8), None),
            (4, 11, "S100", 200, D(2024, 3, 1, 7), None),
        ],
        DEALS,
    )
    phones = spark.createDataFrame(
        [(1, "CONTACT", 100, "PHONE", "0911"), (2, "CONTACT", 200, "PHONE", "0922"), (3, "CONTACT", 200, "PHONE", "")],
        PHONES,
    )
    history = spark.createDataFrame(
        [(1, 1, D(2024, 1, 2), "S100"), (2, 2, D(2024, 2, 2), "S40"), (3, 3, None, "S40"), (4, 4, D(2024, 3, 2), "S100")],
        HISTORY,
    )
    got = {r.phone: r.stage_name for r in funnel.latest_deal_stage(stages(spark), deals, phones, history).collect()}
    # Same creation day: the higher id (4) wins although it was created earlier that day.
    assert got == {"0911": "L2 need", "0922": "L8 won"}


def test_package_eligibility_like_uni(spark):
    pk = spark.createDataFrame(
        [(1, "uni 1", 0, None, None, None, 1), (2, "Uni 1", 0, None, None, None, 1),
         (3, None, 0, None, None, None, 1), (4, "Pack (UNI)", 0, None, None, None, None)],
        PACKAGES,
    )
    got = {r.id: r.eligible for r in purchases.package_eligibility(pk).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False}


def _profile(spark, orders):
    pk = spark.createDataFrame(
        [(1, "Babi pack", 0, "p", "Babi", "s", 1), (2, "Tutor pack", 0, "p", "Tutor", "s", 1),
         (3, "Edu pack", 0, "p", "Edu Tutor", "s", 1), (4, "Other pack", 0, "p", "Other", "s", 1)],
        PACKAGES,
    )
    po = spark.createDataFrame(orders, PURCHASES)
    return {r.phone: (r.lan_mua, r.product_group) for r in purchases.latest_purchase(po, pk).collect()}, po, pk


def test_lan_mua_is_position_of_latest_group(spark):
    got, _, _ = _profile(
        spark,
        [
            (1, "A", D(2024, 1, 1), 10, 1, None), (2, "A", D(2024, 2, 1), 10, 2, None),
            (3, "B", D(2024, 1, 1), 10, 2, None), (4, "B", D(2024, 2, 1), 10, 1, None),
            (5, "C", D(2024, 1, 1), 10, 1, None), (6, "C", None, 10, 2, None),
            (7, "D", D(2024, 1, 1), 10, 1, None), (8, "D", D(2024, 1, 1), 10, 2, None),
            (9, "E", D(2024, 1, 1), 0, 1, None),
        ],
    )
    assert got == {"A": (2, "Tutor"), "B": (1, "Babi"), "C": (2, "Tutor"), "D": (2, "Tutor")}


def test_buyer_type_and_campaign_templates(spark):
    sheet = spark.createDataFrame(
        [("P1", "1"), ("P2", "2"), ("P3", "3"), ("P4", ""), ("0900000001", "1"), ("0900000001", "1")],
        "phone string, cap string",
    )
    _, po, pk = _profile(
        spark,
        [(1, "P1", D(2024, 1, 1), 10, 3, None), (2, "P2", D(2024, 1, 1), 10, 4, None),
         (3, "P3", D(2024, 1, 1), 10, 1, None), (4, "P3", D(2024, 2, 1), 10, 2, None)],
    )
    deals = spark.createDataFrame([(1, 11, "S70", 100, D(2024, 1, 1), None)], DEALS)
    phones = spark.createDataFrame([(1, "CONTACT", 100, "PHONE", "P1")], PHONES)
    history = spark.createDataFrame([(1, 1, D(2024, 1, 2), "S70")], HISTORY)
    rows = assignment.assign_campaigns(sheet, stages(spark), deals, phones, history, po, pk).collect()
    got = sorted((r.phone, r.campaign_mapped) for r in rows)
    assert got == [
        ("0900000001", "Org_KidClass_Tu-van_Demo_nobuy_Lead_c1"),
        ("0900000001", "Org_KidClass_Tu-van_Demo_nobuy_Lead_c1"),
        ("P1", "Org_KidClass_Tu-van-Demo_isbuy_Edu_deal_c1"),
        ("P2", "Org_KidClass_Tu-van_Demo_nobuy_Lead_c2"),
        ("P3", "Org_KidClass_Tu-van_Demo_isbuy_Lead_2sp_c3"),
        ("P4", None),
    ]
    empty = spark.createDataFrame([(None, "1"), ("", "2")], "phone string, cap string")
    assert assignment.listed_phone_purchases(empty, po, pk).count() == 0


def test_stage_class_truth_table(spark):
    names = ["\tL5 x", "L8", " L6 ", "L4", "L9", "L10", "l5", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.c for r in df.select(stage_class("name").alias("c")).collect()]
    assert got == ["Deal", "Deal", "Deal", "Lead", "Lead", "Lead", "Lead", "Lead"]


def _sheets(spark, handouts, orders):
    return spark.createDataFrame(handouts, HANDOUTS), spark.createDataFrame(orders, ORDERS)


def test_conversion_is_a_ratio_of_counts(spark):
    h, o = _sheets(
        spark,
        [("p", D(2024, 1, 2), "camp"), ("p", None, "camp")],
        [("p", D(2024, 1, 3), "camp"), ("q", D(2024, 1, 4), "camp"), ("r", D(2024, 1, 10), "camp")],
    )
    weekly = report.weekly_conversion(h, o).collect()
    assert [(r.week_start, r.l5, r.l8, r.tlc) for r in weekly] == [(dt.date(2024, 1, 1), 1, 2, 200.0)]
    overall = report.overall_conversion(h, o).first()
    assert (overall.total_l5, overall.total_l8, overall.tlc_total) == (1, 3, 300.0)


def test_null_campaign_counts_in_totals_only(spark):
    h, o = _sheets(spark, [("p", D(2024, 1, 2), None), ("p", D(2024, 1, 2), "a")], [("p", D(2024, 1, 3), None)])
    rows = {r.campaign_name: r for r in report.campaign_conversion(h, o).collect()}
    assert rows[None].l5 == 0 and rows[None].l8 == 0
    assert rows["a"].pct_l5 == 50.0 and rows["a"].pct_l8 == 0.0


def test_mean_share_includes_zero_weeks(spark):
    h, _ = _sheets(spark, [("p", D(2024, 1, 2), "a"), ("p", D(2024, 1, 9), "b")], [])
    rows = {(r.campaign_name, str(r.week_start)): r for r in report.campaign_mix_shares(h).collect()}
    assert rows[("a", "2024-01-01")].share == 100.0 and rows[("a", "2024-01-08")].share == 0.0
    assert rows[("a", "2024-01-01")].mean_share == 50.0


def test_weeks_of_different_years_stay_apart(spark):
    h, o = _sheets(spark, [("p", D(2018, 1, 3), "a"), ("p", D(2024, 1, 3), "a")], [])
    rows = report.report_weeks(h).collect()
    assert [(str(r.week_start), r.week_label, r.week_no) for r in rows] == [
        ("2018-01-01", "01/01", 1), ("2024-01-01", "01/01", 2),
    ]


def test_segments_are_independent_and_lift_guarded(spark):
    h, o = _sheets(spark, [("p", D(2024, 1, 2), "NoBuy_isbuy"), ("p", D(2024, 1, 2), "x_nobuy")], [])
    seg = {r.segment: r for r in report.segment_conversion(h, o).collect()}
    assert seg["nobuy"].l5 == 2 and seg["isbuy"].l5 == 1 and seg["nobuy"].pct_l8 is None
    lift = report.segment_lift(h, o).first()
    assert lift.nobuy_tlc == 0.0 and lift.lift is None


def test_correlation_edge_cases(spark):
    one_week = _sheets(spark, [("p", D(2024, 1, 2), "nobuy_a")], [("p", D(2024, 1, 3), "nobuy_a")])
    r = report.mix_correlation(*one_week).first()
    assert (r.weeks, r.corr, r.verdict) == (1, 0.0, "none")
    constant = _sheets(
        spark, [("p", D(2024, 1, 2), "nobuy_a"), ("p", D(2024, 1, 9), "nobuy_a")], [("p", D(2024, 1, 3), "x")]
    )
    r = report.mix_correlation(*constant).first()
    assert (r.weeks, r.corr, r.verdict) == (2, None, "undefined")


def test_formatting_and_cleanup(spark):
    df = spark.createDataFrame(
        [(0.25, "a\x01\t\x0b\nb\x1f", "Org_KidClass_Tu-van-Demo_" + "x" * 40, "y" * 41)],
        "x double, s string, n40 string, n41 string",
    )
    r = df.select(
        format_one_decimal("x").alias("f"),
        format_one_decimal(F.lit(0.35)).alias("g"),
        strip_control_chars("s").alias("c"),
        short_name("n40").alias("n40"),
        short_name("n41").alias("n41"),
        correlation_verdict(F.lit(-0.5)).alias("v"),
    ).first()
    assert (r.f, r.g, r.c) == ("0.2", "0.3", "a\t\nb")
    assert r.n40 == "x" * 40 and r.n41 == "y" * 37 + "..."
    assert r.v == "negative"


def test_wide_matrix_pivots_in_week_order(spark):
    h, o = _sheets(
        spark,
        [("p", D(2024, 1, 2), "a"), ("p", D(2024, 1, 9), "a"), ("p", D(2024, 1, 9), "b")],
        [("p", D(2024, 1, 10), "b")],
    )
    cells = report.conversion_matrix_cells(h, o)
    wide = report.wide_matrix(cells, ["rank_rate", "label"], "week_no", "cell", [1, 2]).orderBy("rank_rate")
    assert wide.columns == ["rank_rate", "label", "1", "2"]
    assert [tuple(r) for r in wide.collect()] == [(1, "b", "-", "100.0"), (2, "a", "-", "-")]
