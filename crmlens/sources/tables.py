"""Loading the CRM extracts and analyst sheets as DataFrames.

Every table is one Parquet dataset named after the table inside a folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so
a job that needs two columns of ``shipments`` reads only those two.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CRM_TABLES = (
    "crm_stages",
    "campaigns",
    "packages",
    "contact_phones",
    "deals",
    "stage_history",
    "purchases",
    "leads",
    "shipments",
    "phone_list",
    "handouts",
    "won_orders",
    "calls",
    "deal_last_moves",
    "app_sessions",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class CrmTables:
    """Lazily loaded tables of one folder, as attributes (``t.deals``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def crm_stages(self) -> DataFrame:
        return self.table("crm_stages")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @cached_property
    def packages(self) -> DataFrame:
        return self.table("packages")

    @cached_property
    def contact_phones(self) -> DataFrame:
        return self.table("contact_phones")

    @cached_property
    def deals(self) -> DataFrame:
        return self.table("deals")

    @cached_property
    def stage_history(self) -> DataFrame:
        return self.table("stage_history")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def leads(self) -> DataFrame:
        return self.table("leads")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @cached_property
    def phone_list(self) -> DataFrame:
        return self.table("phone_list")

    @cached_property
    def handouts(self) -> DataFrame:
        return self.table("handouts")

    @cached_property
    def won_orders(self) -> DataFrame:
        return self.table("won_orders")

    @cached_property
    def calls(self) -> DataFrame:
        return self.table("calls")

    @cached_property
    def deal_last_moves(self) -> DataFrame:
        return self.table("deal_last_moves")

    @cached_property
    def app_sessions(self) -> DataFrame:
        return self.table("app_sessions")
