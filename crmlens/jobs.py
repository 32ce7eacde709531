"""Entry points: one ``(spark, folder) -> DataFrame`` function per job.

``folder`` holds the CRM extracts and sheets as ``<table>.parquet``.  Each
function loads only the tables its job reads and returns the lazy result;
nothing is collected except the bounded report-week lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.functions.rules import stage_class
from crmlens.plans import assignment, cohort, customers, funnel, identity, journeys, leads, propensity, purchases, reach, report, shipments, stage_paths, stock
from crmlens.session import work_dir
from crmlens.sources.tables import CrmTables
from crmlens.sources.workbooks import write_workbooks
from crmlens.streaming import jobs as stream_jobs
from crmlens.streaming import latest_stage
from crmlens.streaming.sources import table_stream


def _t(spark: SparkSession, folder: str) -> CrmTables:
    return CrmTables(spark, folder)


# Funnel -------------------------------------------------------------------------------------


def deal_stage_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The stage list of the sales funnel."""
    return funnel.stage_dimension(_t(spark, folder).crm_stages)


def stage_name_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each funnel stage classified Lead or Deal for campaign assignment."""
    dim = funnel.stage_dimension(_t(spark, folder).crm_stages)
    return dim.select("id", "stage_name", stage_class(F.col("stage_name")).alias("stage_class"))


def deal_stage_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage move of a funnel deal with its stage's sort and name."""
    t = _t(spark, folder)
    return funnel.deal_stage_moves(t.crm_stages, t.deals, t.stage_history)


def deal_funnel_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Per (deal, phone): first time at funnel levels 1-8 and the furthest stage sort."""
    t = _t(spark, folder)
    return funnel.deal_funnel_milestones(t.crm_stages, t.deals, t.contact_phones, t.stage_history, t.campaigns)


def funnel_reach_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign group and level: funnel deals, those reaching the level, and the share."""
    t = _t(spark, folder)
    return funnel.funnel_reach_by_group(t.crm_stages, t.deals, t.stage_history, t.campaigns)


def weekly_funnel_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation week and level: funnel deals, those reaching the level, and the share."""
    t = _t(spark, folder)
    return funnel.weekly_funnel_reach(t.crm_stages, t.deals, t.stage_history)


def crm_weekly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of reaching level 5: those deals, how many reached level 8, and the rate."""
    t = _t(spark, folder)
    return funnel.crm_weekly_conversion(t.crm_stages, t.deals, t.stage_history)


def funnel_milestone_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median hours from creation day to each level, per campaign group."""
    t = _t(spark, folder)
    return funnel.funnel_milestone_percentiles(t.crm_stages, t.deals, t.stage_history, t.campaigns)


def latest_deal_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone: the furthest stage name of its newest funnel deal."""
    t = _t(spark, folder)
    return funnel.latest_deal_stage(t.crm_stages, t.deals, t.contact_phones, t.stage_history)


# Purchases ----------------------------------------------------------------------------------


def package_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Per package: whether it counts for purchase profiles."""
    return purchases.package_eligibility(_t(spark, folder).packages)


def eligible_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible orders with package and category, repeated per same-named campaign."""
    t = _t(spark, folder)
    return purchases.eligible_purchases(t.purchases, t.packages, t.campaigns)


def purchase_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible order with its product-group rank and recency rank in its phone."""
    t = _t(spark, folder)
    return purchases.purchase_ranks(t.purchases, t.packages)


def purchase_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone: distinct product groups, eligible orders, orders without a group."""
    t = _t(spark, folder)
    return purchases.purchase_group_count(t.purchases, t.packages)


def latest_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone: lan_mua and product group of the latest eligible order."""
    t = _t(spark, folder)
    return purchases.latest_purchase(t.purchases, t.packages)


def cross_sell_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which product group customers buy after each one, how often and how much later."""
    t = _t(spark, folder)
    return purchases.cross_sell_paths(t.purchases, t.packages)


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per buying phone: buyer type, trimmed product and product key."""
    t = _t(spark, folder)
    return purchases.buyer_segments(t.purchases, t.packages)


# Assignment ---------------------------------------------------------------------------------


def _assignment_inputs(spark: SparkSession, folder: str):
    t = _t(spark, folder)
    return (t.phone_list, t.crm_stages, t.deals, t.contact_phones, t.stage_history, t.purchases, t.packages)


def assign_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign name for every row of the phone sheet from its stage and purchase profile."""
    return assignment.assign_campaigns(*_assignment_inputs(spark, folder))


def listed_phone_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest deal stage of the phones listed in the phone sheet."""
    t = _t(spark, folder)
    return assignment.listed_phone_stages(t.phone_list, t.crm_stages, t.deals, t.contact_phones, t.stage_history)


def listed_phone_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Latest purchase profile of the phones listed in the phone sheet."""
    t = _t(spark, folder)
    return assignment.listed_phone_purchases(t.phone_list, t.purchases, t.packages)


def campaign_assignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment rows per stage class and per buyer type."""
    return assignment.campaign_assignment_counts(*_assignment_inputs(spark, folder))


def assignment_lookup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of the counts an assignment run reports."""
    return assignment.assignment_lookup_counts(*_assignment_inputs(spark, folder))


def assignment_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten assignment rows in sheet order."""
    return assignment.assignment_preview(*_assignment_inputs(spark, folder))


# Leads and shipments ------------------------------------------------------------------------


def campaign_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads of the demo campaign group with phones and recency rank per phone."""
    t = _t(spark, folder)
    return leads.campaign_leads(t.leads, t.campaigns, t.contact_phones)


def lead_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed leads per campaign group and failure reason."""
    t = _t(spark, folder)
    return leads.lead_failure_reasons(t.leads, t.campaigns)


def control_char_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Lead text without the characters spreadsheets reject."""
    return leads.control_char_cleanup(_t(spark, folder).leads)


def campaign_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Paid shipments of the demo campaign as (phone, current_order_date), links repeated."""
    t = _t(spark, folder)
    return shipments.campaign_orders(t.shipments, t.campaigns, t.deals, t.leads)


def shipment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Paid shipment versions with campaign, basket, deal, lead, owner and status label."""
    t = _t(spark, folder)
    return shipments.shipment_attribution(t.shipments, t.campaigns, t.deals, t.leads, t.purchases)


def freeze_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Paid shipment rows and distinct shipments per snapshot and status label."""
    return shipments.freeze_status_counts(_t(spark, folder).shipments)


def shipment_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the frozen history, then the same-day input, into a fresh shipment table."""
    t = _t(spark, folder)
    path = work_dir(spark, "shipment_table")
    source = F.col("table_source")
    shipments.upsert_shipments(spark, path, t.shipments.where(source == shipments.FROZEN_SOURCE))
    shipments.upsert_shipments(spark, path, t.shipments.where(~source.eqNullSafe(shipments.FROZEN_SOURCE)))
    schema = t.shipments.select(*shipments.SHIPMENT_COLUMNS).schema
    return shipments.shipment_table(path, schema).current(spark)


def freeze_revenue_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen revenue beside today's, per campaign group, order month and order status."""
    t = _t(spark, folder)
    return shipments.freeze_revenue_drift(t.shipments, t.campaigns)


def lead_call_response(spark: SparkSession, folder: str) -> DataFrame:
    """Per distributor: time to the first call, and deals of promptly called leads against the others."""
    t = _t(spark, folder)
    return leads.lead_call_response(t.leads, t.table("calls"))


def contact_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts and leads grouped by shared phone numbers, transitively."""
    return identity.contact_identity_groups(_t(spark, folder).contact_phones)


# Conversion report --------------------------------------------------------------------------


def _sheets(spark: SparkSession, folder: str):
    t = _t(spark, folder)
    return t.handouts, t.won_orders


def campaign_week_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-outs and won orders per campaign and week: the report's base counts."""
    return report.campaign_week_counts(*_sheets(spark, folder))


def report_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Report weeks with day/month labels and positions."""
    return report.report_weeks(_t(spark, folder).handouts)


def weekly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per report week: hand-outs, won orders and conversion."""
    return report.weekly_conversion(*_sheets(spark, folder))


def overall_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The report headline: totals, overall conversion, first and last week."""
    return report.overall_conversion(*_sheets(spark, folder))


def campaign_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per report campaign: hand-outs, won orders, conversion and shares."""
    return report.campaign_conversion(*_sheets(spark, folder))


def campaign_mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's share of every week's hand-outs and its mean share."""
    return report.campaign_mix_shares(_t(spark, folder).handouts)


def conversion_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every report campaign x report week with hand-outs, orders and conversion."""
    return report.conversion_grid(*_sheets(spark, folder))


def campaign_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Report campaigns ordered by the sum of their weekly conversion rates."""
    return report.campaign_rate_ranking(*_sheets(spark, folder))


def campaign_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Won orders per report campaign within report weeks, ranked."""
    return report.campaign_order_totals(*_sheets(spark, folder))


def segment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-outs, orders, conversion and shares of the non-buyer and buyer segments."""
    return report.segment_conversion(*_sheets(spark, folder))


def segment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer-segment conversion over non-buyer conversion."""
    return report.segment_lift(*_sheets(spark, folder))


def weekly_segment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per report week: non-buyer share of hand-outs beside the conversion rate."""
    return report.weekly_segment_share(*_sheets(spark, folder))


def mix_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the weekly non-buyer share with the weekly rate, with a verdict."""
    return report.mix_correlation(*_sheets(spark, folder))


def weekly_conversion_text(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly overview table as printed text."""
    return report.weekly_conversion_text(*_sheets(spark, folder))


def campaign_conversion_text(spark: SparkSession, folder: str) -> DataFrame:
    """The per-campaign conversion table as printed text."""
    return report.campaign_conversion_text(*_sheets(spark, folder))


def conversion_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign x week conversion matrix as printed cells."""
    return report.conversion_matrix_cells(*_sheets(spark, folder))


def campaign_mix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly hand-out share matrix as printed cells."""
    return report.campaign_mix_cells(_t(spark, folder).handouts)


def orders_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign x week won-orders matrix as printed cells."""
    return report.orders_matrix_cells(*_sheets(spark, folder))


def campaign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Non-buyer and buyer segment flags per campaign."""
    return report.campaign_segments(_t(spark, folder).campaigns)


def campaign_short_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display names of the hand-out campaigns."""
    return report.campaign_short_names(_t(spark, folder).handouts)


def report_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, undated, campaign-less and repeated rows and date span per uploaded sheet."""
    return report.report_input_audit(*_sheets(spark, folder))


def cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per hand-out week and campaign: hand-outs converting within 7, 14 and 21 days."""
    return cohort.cohort_conversion(*_sheets(spark, folder))


def campaign_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Won orders by the credited campaign and the campaign of the phone's last hand-out before."""
    t = _t(spark, folder)
    return cohort.campaign_last_touch(t.won_orders, t.handouts)


# Streaming ----------------------------------------------------------------------------------
#
# Each entry point streams the growing tables of ``folder`` to completion
# (``availableNow``) into a fresh folder under the shared checkpoint folder
# and returns the resulting table.


def _stream(spark: SparkSession, folder: str, name: str, schema_of: DataFrame):
    # A pattern, as a stream takes a single file only through one; it matches a folder of files as well.
    return table_stream(spark, f"{folder.rstrip('/')}/{name}[.]parquet", schema_of.schema)


def stream_funnel_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """deal_funnel_milestones maintained by a stream over the stage moves."""
    t = _t(spark, folder)
    base = work_dir(spark, "stream_funnel_milestones")
    query = stream_jobs.funnel_milestones_stream(
        _stream(spark, folder, "stage_history", t.stage_history),
        t.crm_stages, t.deals, t.contact_phones, t.campaigns,
        f"{base}/table", f"{base}/checkpoint",
    )
    query.awaitTermination()
    return stream_jobs.read_milestones(spark, f"{base}/table")


def stream_latest_deal_stage(spark: SparkSession, folder: str) -> DataFrame:
    """latest_deal_stage maintained by streams over deals, phones and stage moves."""
    t = _t(spark, folder)
    base = work_dir(spark, "stream_latest_deal_stage")
    latest_stage.latest_deal_stage_streams(
        _stream(spark, folder, "deals", t.deals),
        _stream(spark, folder, "contact_phones", t.contact_phones),
        _stream(spark, folder, "stage_history", t.stage_history),
        t.crm_stages,
        f"{base}/table", f"{base}/work", f"{base}/checkpoint",
    )
    return latest_stage.read_latest_deal_stage(spark, f"{base}/table")


def stream_campaign_orders(spark: SparkSession, folder: str) -> DataFrame:
    """campaign_orders appended by a stream over the shipment versions."""
    t = _t(spark, folder)
    base = work_dir(spark, "stream_campaign_orders")
    query = stream_jobs.campaign_orders_stream(
        _stream(spark, folder, "shipments", t.shipments),
        t.campaigns, t.deals, t.leads,
        f"{base}/output", f"{base}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.schema("phone string, current_order_date timestamp_ntz").parquet(f"{base}/output")


def stream_weekly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """weekly_conversion maintained by streams over both sheets."""
    t = _t(spark, folder)
    base = work_dir(spark, "stream_weekly_conversion")
    query = stream_jobs.weekly_conversion_stream(
        _stream(spark, folder, "handouts", t.handouts),
        _stream(spark, folder, "won_orders", t.won_orders),
        f"{base}/table", f"{base}/checkpoint",
    )
    query.awaitTermination()
    return stream_jobs.read_weekly_conversion(spark, f"{base}/table")


def stream_overdue_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Distributed leads that nobody called within a day, maintained by streams over leads and calls."""
    t = _t(spark, folder)
    base = work_dir(spark, "stream_overdue_leads")
    query = stream_jobs.overdue_leads_stream(
        _stream(spark, folder, "leads", t.leads), _stream(spark, folder, "calls", t.calls), f"{base}/table", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return stream_jobs.read_overdue_leads(spark, f"{base}/table")


# Report as a table, approximations and exports ------------------------------------------------


def conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of the conversion report as one long table."""
    return report.conversion_report(*_sheets(spark, folder))


def approx_distinct_handout_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Per hand-out campaign: rows and an estimate of distinct phones."""
    return report.approx_distinct_handout_phones(_t(spark, folder).handouts)


def group_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """The demo-campaign lead list written as one workbook per campaign; returns the manifest."""
    t = _t(spark, folder)
    rows = leads.campaign_leads(t.leads, t.campaigns, t.contact_phones)
    out = work_dir(spark, "lead_workbooks")
    return write_workbooks(
        rows, out, by=["campaign_name"], prefix="leads", order=[F.col("phone").asc_nulls_last(), F.col("rnk")]
    )


def lead_conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead source and campaign group: leads, linked deals, deals reaching L5 and L8."""
    t = _t(spark, folder)
    return leads.lead_conversion_by_source(t.leads, t.campaigns, t.deals, t.crm_stages, t.stage_history)


def sales_owner_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales login: hand-outs and those converting within 21 days."""
    return cohort.sales_owner_conversion(*_sheets(spark, folder))


def deal_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign group and level: hours to reach the next level."""
    t = _t(spark, folder)
    return funnel.deal_stage_durations(t.crm_stages, t.deals, t.stage_history, t.campaigns)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per phone number across contacts, leads, deals, orders and hand-outs."""
    t = _t(spark, folder)
    return customers.customer_profiles(t.contact_phones, t.deals, t.purchases, t.handouts)


def buyer_type_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and buyer type at hand-out: hand-outs converting within 21 days."""
    t = _t(spark, folder)
    return customers.buyer_type_conversion(t.handouts, t.won_orders, t.purchases, t.packages)


def funnel_daily_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Deals in each funnel stage at the end of every day."""
    t = _t(spark, folder)
    return stock.funnel_daily_stock(t.crm_stages, t.deals, t.stage_history, t.deal_last_moves)


def funnel_level_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign group and level: how many deals reach it and how soon, open deals included."""
    t = _t(spark, folder)
    return funnel.funnel_level_times(t.crm_stages, t.deals, t.stage_history, t.campaigns)


def open_deal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and value to expect from today's open deals, per campaign group and stage."""
    t = _t(spark, folder)
    return funnel.open_deal_forecast(t.crm_stages, t.deals, t.stage_history, t.campaigns)


def customer_value_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer over the months after the first order."""
    return customers.customer_value_cohorts(_t(spark, folder).purchases)


def campaign_reach_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct phones per campaign in the 1, 3 and 12 months up to each month, from stored daily summaries."""
    stored = f"{work_dir(spark, 'daily_reach')}/summaries"
    reach.daily_reach(_t(spark, folder).handouts).write.parquet(stored)
    return reach.campaign_reach_periods(spark.read.parquet(stored))


def campaign_order_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Won orders that would be lost without each campaign."""
    return journeys.campaign_order_shares(*_sheets(spark, folder))


def funnel_common_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of stages that at least 5 % of the deals go through, and how often those deals are won."""
    t = _t(spark, folder)
    return stage_paths.common_paths(t.crm_stages, t.deals, t.stage_history)


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone: the chance that a hand-out soon after the score time brings an order."""
    t = _t(spark, folder)
    return propensity.purchase_propensity(t.phone_list, t.handouts, t.won_orders, t.app_sessions)
