"""Shipments: paid orders of a campaign from the frozen and same-day snapshots.

Shipment versions arrive in two snapshots of one shape: the frozen history
and the same-day input.  Recent shipments appear in both, and the extracts
keep both copies (a UNION ALL).  A frozen order is "unique" when its current
order date still equals its order date, otherwise "duplicate" (changed).

Scale notes.  Campaigns are a small dimension and filter the shipments before
any large join.  The deal and lead
links are left joins that may repeat a shipment; that fan-out is part of the
result.  Only the needed columns are read from the 27-column snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.functions.dates import whole_second
from crmlens.functions.text import strip_control_chars
from crmlens.operators.relational import latest_per_key
from crmlens.plans.leads import DEMO_CAMPAIGN_GROUP
from crmlens.sources.snapshot import export_snapshot, snapshot_name
from crmlens.sources.upsert import VersionedTable
from crmlens.sources.workbooks import write_workbooks

DEMO_CAMPAIGN_NAME = "Org_KidClass_TU_Demo_Team_C_c1"
FROZEN_SOURCE = "FACT_CRM_SHIPMENT_FREEZE"
TODAY_SOURCE = "FACT_CRM_SHIPMENT_TODAY_INPUT"
# Labels of the frozen-order status: unchanged versus changed current date.
FREEZE_UNIQUE = "1.Đóng băng unique"
FREEZE_CHANGED = "2.Đóng băng trùng"

SHIPMENT_COLUMNS = (
    "deal_shipment_id",
    "table_source",
    "shipment_data_type",
    "crm3_campaign_id",
    "campaign_name",
    "crm1_order_id",
    "phone",
    "contact_id",
    "freeze_price",
    "current_price",
    "order_date",
    "current_order_date",
    "shipment_created_date",
    "shipment_modified_date",
    "close_deal_date",
    "deal_shipment_stage",
    "order_freeze_status",
    "order_current_status",
    "group_status",
    "shipment_assigned_by_id",
    "deal_sales_id",
    "ship_code",
    "username",
    "crm1_package_id",
    "is_contact_test",
    "is_unique_order_id",
    "crm1_updated_at",
)


def stack_snapshots(frozen: DataFrame, today: DataFrame) -> DataFrame:
    """All rows of two snapshots of one shape; shipments in both, and repeated rows, stay.

    Snapshots whose column names or types differ are rejected: a union that
    filled or cast columns would hide a changed extract.  The order of the
    columns may differ.
    """
    def shape(snapshot: DataFrame) -> set[tuple[str, str]]:
        return {(f.name, f.dataType.simpleString()) for f in snapshot.schema}

    if shape(frozen) != shape(today):
        differing = sorted(f"{name} {kind}" for name, kind in shape(frozen) ^ shape(today))
        raise ValueError(f"the snapshots differ in {', '.join(differing)}")
    return frozen.unionByName(today)


def freeze_label(order_date: Column, current_order_date: Column) -> Column:
    """'unique' when the two dates are equal, else 'changed' (also when either is NULL)."""
    same = F.coalesce(order_date == current_order_date, F.lit(False))
    return F.when(same, F.lit(FREEZE_UNIQUE)).otherwise(F.lit(FREEZE_CHANGED))


def paid_shipments(shipments: DataFrame) -> DataFrame:
    return shipments.where(F.col("freeze_price") > 0)


def _link_deals_and_leads(rows: DataFrame, deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Repeat each row per linked deal, and each of those per lead linked to that deal."""
    linked_deals = deals.where(F.col("uf_crm_link_deal_shipment").isNotNull()).select(
        F.col("uf_crm_link_deal_shipment").alias("_ship"), F.col("id").alias("deal_id"), "uf_crm_utm_content"
    )
    linked_leads = leads.where(F.col("uf_crm_link_new_deal").isNotNull()).select(
        F.col("uf_crm_link_new_deal").alias("_deal"), F.col("id").alias("lead_id"), F.col("assigned_by_id")
    )
    with_deal = rows.join(linked_deals, rows["deal_shipment_id"] == linked_deals["_ship"], "left").drop("_ship")
    return with_deal.join(linked_leads, with_deal["deal_id"] == linked_leads["_deal"], "left").drop("_deal")


def campaign_orders(
    shipments: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    leads: DataFrame,
    group: str = DEMO_CAMPAIGN_GROUP,
    name: str = DEMO_CAMPAIGN_NAME,
) -> DataFrame:
    """Paid shipments of one campaign as (phone, current_order_date), links repeated."""
    camp = campaigns.where((F.col("camp_level2") == group) & (F.col("campaign_name") == name)).select(
        F.col("id").alias("crm3_campaign_id")
    )
    rows = paid_shipments(shipments).select("deal_shipment_id", "crm3_campaign_id", "phone", "current_order_date")
    rows = rows.join(camp, "crm3_campaign_id", "left_semi")
    if not shipments.isStreaming:
        # One campaign links to few deals and leads: find those before joining, so the rest isn't shuffled.
        ids = rows.select(F.col("deal_shipment_id").alias("uf_crm_link_deal_shipment"))
        deals = deals.join(ids, "uf_crm_link_deal_shipment", "left_semi")
        leads = leads.join(deals.select(F.col("id").alias("uf_crm_link_new_deal")), "uf_crm_link_new_deal", "left_semi")
    linked = _link_deals_and_leads(rows, deals, leads)
    return linked.select(strip_control_chars(F.col("phone")).alias("phone"), "current_order_date")


def shipment_attribution(
    shipments: DataFrame, campaigns: DataFrame, deals: DataFrame, leads: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Paid shipment versions with campaign, basket, linked deal, lead and owner, and status label."""
    camps = campaigns.select(F.col("id").alias("crm3_campaign_id"), "camp_level2", F.col("campaign_name").alias("_cname"))
    rows = paid_shipments(shipments).select(
        "deal_shipment_id", "table_source", "crm3_campaign_id", "phone", "order_date", "current_order_date",
        "crm1_order_id",
    )
    baskets = purchases.select(F.col("id").alias("crm1_order_id"), "group_id")
    with_dims = rows.join(camps, "crm3_campaign_id", "left").join(baskets, "crm1_order_id", "left")
    linked = _link_deals_and_leads(with_dims, deals.select("id", "uf_crm_link_deal_shipment", "uf_crm_utm_content"),
                                   leads.select("id", "uf_crm_link_new_deal", "assigned_by_id"))
    return linked.select(
        "deal_shipment_id",
        "table_source",
        "crm3_campaign_id",
        "camp_level2",
        F.col("_cname").alias("campaign_name"),
        "phone",
        "order_date",
        "current_order_date",
        "group_id",
        "deal_id",
        "uf_crm_utm_content",
        "lead_id",
        "assigned_by_id",
        freeze_label(F.col("order_date"), F.col("current_order_date")).alias("freeze_label"),
    )


def freeze_status_counts(shipments: DataFrame) -> DataFrame:
    """Paid shipment rows and distinct shipments per snapshot and status label."""
    rows = paid_shipments(shipments).select(
        "table_source", "deal_shipment_id", freeze_label(F.col("order_date"), F.col("current_order_date")).alias("freeze_label")
    )
    return rows.groupBy("table_source", "freeze_label").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("deal_shipment_id").alias("shipments")
    )


def current_versions(shipments: DataFrame) -> DataFrame:
    """The current version of every shipment.

    Latest shipment_modified_date wins; on a tie the same-day input beats the
    frozen history, then the latest crm1_updated_at (NULL lowest).  Remaining
    ties are broken by the row's content, so identical copies collapse and the
    choice is deterministic.  One hash aggregate per shipment id, combined
    map-side.
    """
    order = [
        F.col("shipment_modified_date"),
        (F.col("table_source") == TODAY_SOURCE),
        F.col("crm1_updated_at"),
    ]
    payload = [c for c in SHIPMENT_COLUMNS if c != "deal_shipment_id"]
    return latest_per_key(shipments.select(*SHIPMENT_COLUMNS), ["deal_shipment_id"], order, payload).select(
        *SHIPMENT_COLUMNS
    )


def shipment_snapshot_merge(shipments: DataFrame) -> DataFrame:
    """Merge the same-day input into the frozen history: one current row per shipment."""
    return current_versions(shipments)


def freeze_revenue_drift(shipments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign group, order month and today's order status: frozen revenue beside today's.

    Each shipment with a frozen price counts once: its latest frozen version
    gives the campaign, month and frozen amount, its latest version of all the
    status and amount of today.  Both are found in one aggregate.
    """
    frozen = F.col("table_source") == FROZEN_SOURCE
    version = F.struct(
        "shipment_modified_date",
        (F.col("table_source") == TODAY_SOURCE).alias("today"),
        "crm1_updated_at",
        "freeze_price",
        "current_price",
        "order_current_status",
        "crm3_campaign_id",
        "order_date",
    )
    latest = shipments.groupBy("deal_shipment_id").agg(
        F.max(F.when(frozen, version)).alias("then"), F.max(version).alias("now")
    )
    groups = campaigns.select(F.col("id").alias("_campaign"), "camp_level2")
    rows = latest.where(F.col("then.freeze_price") > 0).select(
        F.col("then.crm3_campaign_id").alias("_campaign"),
        F.trunc("then.order_date", "month").alias("order_month"),
        F.col("now.order_current_status").alias("status"),
        F.col("then.freeze_price").alias("_then"),
        F.coalesce("now.current_price", F.lit(0)).cast("decimal(18,2)").alias("_now"),
    )
    return rows.join(groups, "_campaign", "left").groupBy("camp_level2", "order_month", "status").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("_then").cast("decimal(28,2)").alias("frozen_total"),
        F.sum("_now").cast("decimal(28,2)").alias("current_total"),
    )


def shipment_table(path: str, schema) -> VersionedTable:
    """The upserted shipment table at ``path``, keyed by deal_shipment_id."""
    return VersionedTable(path, schema, "deal_shipment_id", current_versions)


def upsert_shipments(spark, path: str, updates: DataFrame) -> int:
    """Merge shipment versions (for example the same-day input) into the table at ``path``.

    Returns the version written.  Re-running after a stop leaves the same content.
    """
    table = shipment_table(path, updates.select(*SHIPMENT_COLUMNS).schema)
    return table.merge(spark, updates)


def export_campaign_orders(
    shipments_df: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    leads: DataFrame,
    out_base: str,
    run_at=None,
    group: str = DEMO_CAMPAIGN_GROUP,
    name: str = DEMO_CAMPAIGN_NAME,
    fmt: str = "parquet",
) -> str | None:
    """Extract the campaign's paid orders to ``<out_base>/Data_Campaign_yyyyMMdd_HHmmss``.

    ``fmt`` is a Spark format or ``xlsx``, which writes a workbook with dates cut to the
    whole second (more, as further parts, beyond the rows that a sheet can hold).  Returns the (first) written
    path, or None when there is nothing to export (then nothing is written).
    """
    rows = campaign_orders(shipments_df, campaigns, deals, leads, group, name)
    if fmt == "xlsx":
        rows = rows.withColumn("current_order_date", whole_second("current_order_date"))
        written = write_workbooks(rows, out_base, prefix=snapshot_name("Data_Campaign", run_at)).collect()
        return min((r.path for r in written), key=lambda path: (len(path), path), default=None)
    return export_snapshot(rows, f"{out_base.rstrip('/')}/Data_Campaign", run_at, fmt)
