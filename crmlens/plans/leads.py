"""Leads: demo-campaign lead lists, failure reasons and export cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.functions.numbers import percent_or_zero
from crmlens.functions.text import blank_as_null, strip_control_chars
from crmlens.operators.relational import rank_within
from crmlens.plans.funnel import deal_milestones

# The campaign group whose leads the demo team works.
DEMO_CAMPAIGN_GROUP = "1.3 KidClass - DEMO CTV"

LEAD_TEXT_COLUMNS = (
    "full_name",
    "uf_crm_l_sub_status",
    "uf_crm_l_ly_do_that_bai",
    "uf_crm_distributor",
    "uf_crm_student_class",
)


def campaign_leads(
    leads: DataFrame,
    campaigns: DataFrame,
    contact_phones: DataFrame,
    group: str = DEMO_CAMPAIGN_GROUP,
) -> DataFrame:
    """Leads of one campaign group with custom fields, phones and recency rank.

    Each kept lead has one row per phone field (or one row with a NULL
    phone); ``rnk`` numbers the rows sharing a phone, newest lead first.
    All NULL phones form one group, and the placeholder phone is shared by
    many leads, so the ranking uses :func:`rank_within`, which spreads one
    phone over several tasks.
    """
    camps = campaigns.where(F.col("camp_level2") == group).select(
        F.col("id").alias("uf_campaign_code"), "camp_level2", "camp_level3", "campaign_name"
    )
    kept = leads.join(camps, "uf_campaign_code")
    phones = contact_phones.where((F.col("entity_id") == "LEAD") & (F.col("type_id") == "PHONE")).select(
        F.col("element_id").alias("id"), F.col("id").alias("_field_id"), blank_as_null("value").alias("phone")
    )
    rows = kept.join(phones, "id", "left")
    ranked = rank_within(
        rows,
        ["phone"],
        [F.col("date_create").desc_nulls_last(), F.col("id").desc(), F.col("_field_id").asc_nulls_first()],
        "rnk",
    )
    return ranked.select(
        "id",
        "full_name",
        "date_create",
        "status_id",
        "rnk",
        "camp_level2",
        "camp_level3",
        "campaign_name",
        "phone",
        "uf_crm_l_sub_status",
        "uf_crm_l_ly_do_that_bai",
        "uf_campaign_code",
        "uf_crm_distributor",
        "uf_crm_so_lan_goi_ra",
        "uf_distributed_date",
        F.col("uf_crm_student_class").alias("lop"),
    )


def lead_failure_reasons(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Failed leads per campaign group and recorded reason (reasons compared as stored)."""
    groups = campaigns.select(F.col("id").alias("uf_campaign_code"), "camp_level2")
    failed = leads.where(F.col("uf_crm_l_ly_do_that_bai").isNotNull()).join(groups, "uf_campaign_code", "left")
    return failed.groupBy("camp_level2", F.col("uf_crm_l_ly_do_that_bai").alias("reason")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("uf_crm_link_new_deal").alias("with_deal"),
        F.sum("uf_crm_so_lan_goi_ra").cast("bigint").alias("calls"),
    )


def control_char_cleanup(leads: DataFrame) -> DataFrame:
    """Lead text columns with the characters spreadsheets reject removed."""
    return leads.select("id", *[strip_control_chars(F.col(c)).alias(c) for c in LEAD_TEXT_COLUMNS])


def lead_conversion_by_source(
    leads: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    crm_stages: DataFrame,
    stage_history: DataFrame,
) -> DataFrame:
    """Per lead source and campaign group: leads, leads linked to a deal, and linked
    deals reaching funnel levels 5 and 8 (counted per lead, as several leads may
    link one deal).

    The deal milestones come from the funnel plan (history pre-aggregated per
    deal), so the skewed history never meets the lead table.
    """
    groups = campaigns.select(F.col("id").alias("uf_campaign_code"), "camp_level2")
    reached = deal_milestones(crm_stages, deals, stage_history).select(
        F.col("owner_id").alias("_deal"), F.col("l5").isNotNull().alias("_l5"), F.col("l8").isNotNull().alias("_l8")
    )
    known = deals.select(F.col("id").alias("_deal"))
    linked = known.join(reached, "_deal", "left")
    rows = (
        leads.select("id", "source_id", "uf_campaign_code", F.col("uf_crm_link_new_deal").alias("_deal"))
        .join(groups, "uf_campaign_code", "left")
        .join(linked.select("_deal", F.lit(True).alias("_known"), "_l5", "_l8"), "_deal", "left")
    )
    counts = rows.groupBy("source_id", "camp_level2").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("with_deal"),
        F.count_if(F.coalesce(F.col("_l5"), F.lit(False))).alias("deal_l5"),
        F.count_if(F.coalesce(F.col("_l8"), F.lit(False))).alias("deal_l8"),
    )
    return counts.select(
        "source_id", "camp_level2", "leads", "with_deal", "deal_l5", "deal_l8",
        (F.col("with_deal") / F.col("leads") * 100).alias("deal_pct"),
        (F.col("deal_l8") / F.col("leads") * 100).alias("won_pct"),
    )


def lead_call_response(leads: DataFrame, calls: DataFrame, prompt_hours: int = 24) -> DataFrame:
    """Per distributor: how fast its leads got their first outbound call, and how often they became deals.

    A lead counts once it was distributed; its first call is the earliest one
    from then on, answered or not.  Leads called within ``prompt_hours`` are
    compared with all others.  The median is approximate for large groups.
    """
    given = leads.where(F.col("uf_distributed_date").isNotNull()).select(
        "id", "uf_crm_distributor", "uf_distributed_date", F.col("uf_crm_link_new_deal").isNotNull().alias("_deal")
    )
    outbound = calls.where((F.col("direction") == "OUT") & F.col("start_time").isNotNull())
    first = (
        outbound.join(given.select(F.col("id").alias("lead_id"), "uf_distributed_date"), "lead_id")
        .where(F.col("start_time") >= F.col("uf_distributed_date"))
        .groupBy(F.col("lead_id").alias("id"))
        .agg(F.min("start_time").alias("_first"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("uf_distributed_date"), F.col("_first")) / F.lit(3_600_000_000.0)
    rows = given.join(first, "id", "left").select("uf_crm_distributor", "_deal", hours.alias("_hours"))
    prompt = F.coalesce(F.col("_hours") < prompt_hours, F.lit(False))
    counts = rows.groupBy("uf_crm_distributor").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("_hours").alias("called"),
        F.count_if(prompt).alias("called_24h"),
        F.percentile_approx("_hours", 0.5, 10_000).alias("median_hours"),
        F.count_if(prompt & F.col("_deal")).alias("deals_24h"),
        F.count_if(~prompt & F.col("_deal")).alias("deals_other"),
    )
    return counts.select(
        "*",
        percent_or_zero("deals_24h", "called_24h").alias("rate_24h"),
        percent_or_zero(F.col("deals_other"), F.col("leads") - F.col("called_24h")).alias("rate_other"),
    )
