"""Campaign assignment: map each phone of an uploaded sheet to a campaign.

For every phone the job looks up the furthest stage of its newest funnel deal
and its latest purchase profile, classifies the stage (Lead / Deal) and the
buyer (nobuy / isbuy / isbuy_2sp, with a product key for single-product
buyers) and fills the matching campaign-name template with the sheet's level
(``cap``).

Scale notes.  The sheet's distinct phones are semi-joined into both lookups
before their per-phone choices, so the CRM is only profiled for listed
phones.  Both lookups return one row per phone, so the left joins back to
the sheet never multiply rows; a phone repeated many times in the sheet is a
skewed join key, which AQE's skew-join handling splits.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crmlens.functions.rules import (
    DEFAULT_PREFIX_GENERAL,
    DEFAULT_PREFIX_PRODUCT,
    buyer_type,
    campaign_name_for,
    product_key,
    stage_class,
)
from crmlens.functions.text import blank_as_null, strip_control_chars
from crmlens.operators.relational import distinct_keys
from crmlens.plans.funnel import latest_deal_stage
from crmlens.plans.purchases import latest_purchase
from crmlens.sources.snapshot import snapshot_name
from crmlens.sources.tables import CrmTables
from crmlens.sources.workbooks import read_workbooks, write_workbooks

RESULT_COLUMNS = ("phone", "cap", "stage_name", "lan_mua", "product_group", "campaign_mapped")
REQUIRED_SHEET_COLUMNS = ("phone", "cap")


def validate_sheet(sheet: DataFrame) -> None:
    """Reject a phone sheet without the phone and cap columns."""
    names = {c.lower() for c in sheet.columns}
    missing = [c for c in REQUIRED_SHEET_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"phone sheet lacks column(s): {', '.join(missing)}")


def listed_keys(phone_list: DataFrame) -> DataFrame:
    """Distinct listed phones as exact text; NULL and '' are not keys."""
    return distinct_keys(phone_list, "phone")


def listed_phone_stages(phone_list, crm_stages, deals, contact_phones, stage_history) -> DataFrame:
    """Latest deal stage of the listed phones only."""
    return latest_deal_stage(crm_stages, deals, contact_phones, stage_history, keys=listed_keys(phone_list))


def listed_phone_purchases(phone_list, purchases, packages) -> DataFrame:
    """Latest eligible purchase profile of the listed phones only."""
    return latest_purchase(purchases, packages, keys=listed_keys(phone_list))


def assignment_details(
    phone_list: DataFrame,
    crm_stages: DataFrame,
    deals: DataFrame,
    contact_phones: DataFrame,
    stage_history: DataFrame,
    purchases: DataFrame,
    packages: DataFrame,
    prefix_general: str = DEFAULT_PREFIX_GENERAL,
    prefix_product: str = DEFAULT_PREFIX_PRODUCT,
) -> DataFrame:
    """Assignment rows with their intermediate classes and sheet position.

    Columns: the result columns plus stage_class, buyer_type, product_key and
    sheet_pos (increasing in sheet order).
    """
    validate_sheet(phone_list)
    sheet = phone_list.select(
        blank_as_null(F.col("phone").cast("string")).alias("phone"),
        blank_as_null(F.col("cap").cast("string")).alias("cap"),
        F.monotonically_increasing_id().alias("sheet_pos"),
    )
    stages = listed_phone_stages(phone_list, crm_stages, deals, contact_phones, stage_history)
    buys = listed_phone_purchases(phone_list, purchases, packages)
    joined = sheet.join(stages, "phone", "left").join(buys, "phone", "left")
    cls = stage_class(F.col("stage_name"))
    btype = buyer_type(F.col("lan_mua"))
    key = F.when(btype == "isbuy", product_key(F.col("product_group")))
    classified = joined.select(
        "*", cls.alias("stage_class"), btype.alias("buyer_type"), key.alias("product_key")
    )
    mapped = campaign_name_for(
        F.col("stage_class"), F.col("buyer_type"), F.col("product_key"), F.col("cap"), prefix_general, prefix_product
    )
    text = ("phone", "cap", "stage_name", "product_group")
    return classified.select(
        *[strip_control_chars(F.col(c)).alias(c) for c in text],
        "lan_mua",
        strip_control_chars(mapped).alias("campaign_mapped"),
        "stage_class",
        "buyer_type",
        "product_key",
        "sheet_pos",
    )


def assign_campaigns(phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages) -> DataFrame:
    """One row per sheet row (repeats kept): phone, cap, lookups and campaign_mapped."""
    details = assignment_details(phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages)
    return details.select(*RESULT_COLUMNS)


def assignment_counts_from(details: DataFrame) -> DataFrame:
    """Result rows per stage class and per buyer type, as (dimension, value, n)."""
    stage = details.groupBy(F.col("stage_class").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    buyer = details.groupBy(F.col("buyer_type").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return stage.select(F.lit("stage").alias("dimension"), "value", "n").unionByName(
        buyer.select(F.lit("isbuy").alias("dimension"), "value", "n")
    )


def campaign_assignment_counts(phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages):
    """Distribution of an assignment run by stage class and by buyer type."""
    details = assignment_details(phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages)
    return assignment_counts_from(details)


def assignment_lookup_counts(phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages):
    """Exactly one row of the counts an assignment run reports; zeros for an empty sheet.

    The sheet is reduced to its phones first, so each lookup runs and joins once.
    """
    validate_sheet(phone_list)
    phone = blank_as_null(F.col("phone").cast("string")).alias("phone")
    per_phone = phone_list.groupBy(phone).agg(F.count(F.lit(1)).alias("n"))
    stages = listed_phone_stages(phone_list, crm_stages, deals, contact_phones, stage_history)
    buys = listed_phone_purchases(phone_list, purchases, packages)
    found = per_phone.join(stages.withColumn("has_stage", F.lit(True)), "phone", "left")
    found = found.join(buys.withColumn("has_purchase", F.lit(True)), "phone", "left")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return found.agg(
        rows_where(F.lit(True)).alias("sheet_rows"),
        F.count("phone").alias("listed_phones"),
        F.count("has_stage").alias("stage_rows"),
        F.count("has_purchase").alias("purchase_rows"),
        rows_where(stage_class("stage_name") == "Deal").alias("deal_rows"),
        rows_where(buyer_type("lan_mua") != "nobuy").alias("isbuy_rows"),
    )


def assignment_preview(
    phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages, n: int = 10
) -> DataFrame:
    """The first ``n`` result rows in sheet order, numbered from 1 (a top-n report)."""
    details = assignment_details(phone_list, crm_stages, deals, contact_phones, stage_history, purchases, packages)
    first = details.orderBy("sheet_pos").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("sheet_pos")).cast("bigint").alias("row_no"), *RESULT_COLUMNS
    )


SHEET_SCHEMA = StructType([StructField("phone", StringType()), StructField("cap", StringType())])


def read_phone_sheet(spark, path: str) -> DataFrame:
    """The phone sheet at ``path`` (.xlsx / .ods workbook or folder, or Parquet), as text.

    Phone and cap are read as text, never as numbers; a sheet without either
    column is rejected.
    """
    lowered = path.lower()
    if lowered.endswith(".parquet") or lowered.endswith(".csv"):
        # A CSV is read by its header, all columns as text, so their order doesn't matter.
        sheet = spark.read.parquet(path) if lowered.endswith(".parquet") else spark.read.option("header", "true").csv(path)
        validate_sheet(sheet)
        return sheet.select(F.col("phone").cast("string"), F.col("cap").cast("string"))
    return read_workbooks(spark, path, SHEET_SCHEMA)


def run_assignment(spark, sheet_path: str, crm_folder: str, out_folder: str, run_at=None):
    """Assign the phones of one sheet and write ``<sheet name>_result_yyyyMMdd_HHmmss.xlsx``.

    Returns (manifest of written files, counts per stage class and buyer type).
    The counts are a few rows and are collected for the run report.
    """
    t = CrmTables(spark, crm_folder)
    sheet = read_phone_sheet(spark, sheet_path)
    details = assignment_details(
        sheet, t.crm_stages, t.deals, t.contact_phones, t.stage_history, t.purchases, t.packages
    ).persist()
    try:
        stem = os.path.splitext(os.path.basename(sheet_path.rstrip("/")))[0]
        name = os.path.basename(snapshot_name(f"{stem}_result", run_at))
        manifest = write_workbooks(
            details.select(*RESULT_COLUMNS, "sheet_pos"),
            out_folder,
            prefix=name,
            order=[F.col("sheet_pos")],
            drop=["sheet_pos"],
        ).collect()
        counts = {(r.dimension, r.value): r.n for r in assignment_counts_from(details).collect()}
    finally:
        details.unpersist()
    return manifest, counts
