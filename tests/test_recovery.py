"""Inputs stored or left behind the way they are on a cluster."""

import os

import pytest
from pyspark.sql import functions as F

from crmlens import jobs
from crmlens.operators import components
from crmlens.operators.components import connected_components
from crmlens.plans import shipments
from crmlens.plans.assignment import read_phone_sheet
from crmlens.sources.tables import CrmTables
from crmlens.sources.workbooks import read_workbooks
from tests.compare import normalised, spark_rows


def test_streams_read_tables_stored_as_folders_of_files(spark, tiny, tmp_path):
    for name in ("handouts", "won_orders"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found = spark_rows(jobs.stream_weekly_conversion(spark, str(tmp_path)))
    assert found and normalised(found) == normalised(spark_rows(jobs.weekly_conversion(spark, tiny)))


def test_a_merge_that_stopped_half_way_loses_nothing(spark, tiny, tmp_path):
    rows = spark.read.parquet(f"{tiny}/shipments.parquet")
    path = str(tmp_path / "table")
    shipments.upsert_shipments(spark, path, rows)
    table = shipments.shipment_table(path, rows.schema)
    full = table.current(spark).count()
    # A version without its _SUCCESS file, as a job that was killed leaves it.
    rows.limit(5).write.parquet(f"{path}/version=2")
    os.remove(f"{path}/version=2/_SUCCESS")
    assert table.current(spark).count() == full
    shipments.upsert_shipments(spark, path, rows.limit(5))
    assert table.latest_version(spark) == 2 and table.current(spark).count() == full


def test_csv_sheets_are_read_by_header(spark, tmp_path):
    # Made-up phone numbers.
    sheet = tmp_path / "sheet.csv"
    sheet.write_text("cap,name,phone\n2,An,0901\n1,Binh,0902\n")
    assert sorted(spark_rows(read_phone_sheet(spark, str(sheet)))) == [("0901", "2"), ("0902", "1")]
    sheet.write_text("phone,level\n0901,2\n")
    with pytest.raises(ValueError):
        read_phone_sheet(spark, str(sheet))


def test_components_of_a_long_chain_a_star_and_no_links(spark):
    chain = spark.range(1000).select("id", (F.col("id") + 1).alias("next"))
    star = spark.range(2001, 2300).select("id", F.lit(2000).cast("bigint").alias("next"))
    found = {r.node: r.component for r in connected_components(chain.union(star), "id", "next").collect()}
    assert found == {i: 0 for i in range(1001)} | {i: 2000 for i in range(2000, 2300)}
    assert connected_components(chain.limit(0), "id", "next").collect() == []


def test_a_small_merge_rewrites_only_the_buckets_it_touches(spark, tiny, tmp_path):
    rows = spark.read.parquet(f"{tiny}/shipments.parquet")
    path = str(tmp_path / "table")
    shipments.upsert_shipments(spark, path, rows)
    shipments.upsert_shipments(spark, path, rows.limit(1))
    written = [name for name in os.listdir(f"{path}/version=2") if name.startswith("bucket=")]
    assert len(written) == 1 < len(os.listdir(f"{path}/version=1"))
    found = shipments.shipment_table(path, rows.schema).current(spark)
    assert normalised(spark_rows(found)) == normalised(spark_rows(shipments.current_versions(rows)))


def test_orders_and_leads_exported_as_workbooks_read_back(spark, tiny, tmp_path):
    t = CrmTables(spark, tiny)
    path = shipments.export_campaign_orders(t.shipments, t.campaigns, t.deals, t.leads, str(tmp_path), fmt="xlsx")
    orders = jobs.campaign_orders(spark, tiny)
    assert (path is None) == orders.isEmpty()
    if path:
        assert read_workbooks(spark, path, orders.schema).count() == orders.count()
    manifest = jobs.group_workbook_export(spark, tiny).collect()
    per_campaign = {r.campaign_name: r["count"] for r in jobs.campaign_leads(spark, tiny).groupBy("campaign_name").count().collect()}
    assert {r.campaign_name: r.rows for r in manifest} == per_campaign
    assert all(os.path.exists(r.path) for r in manifest)


def test_the_preview_is_the_beginning_of_the_assignment(spark, tiny):
    phones = [r.phone or None for r in spark.read.parquet(f"{tiny}/phone_list.parquet").limit(10).collect()]
    found = sorted(jobs.assignment_preview(spark, tiny).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in found] == list(range(1, len(phones) + 1)) and [r.phone for r in found] == phones


def test_a_round_of_components_is_three_shuffles(spark):
    links = spark.createDataFrame([(9, k) for k in range(1, 8)] + [(12, 11), (11, 10), (11, 9)], "u int, v int").checkpoint()
    moved = components._smaller_to_smallest(components._larger_to_smallest(links))
    assert moved._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 3
    assert moved.count() <= links.count()
    found = {r.node: r.component for r in connected_components(links, "u", "v").collect()}
    assert found == dict.fromkeys([*range(1, 8), *range(9, 13)], 1)
