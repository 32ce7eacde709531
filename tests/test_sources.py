"""Round trips and behaviour of the sources and sinks."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from crmlens.plans import assignment, shipments
from crmlens.sources.jdbc import jdbc_options
from crmlens.sources.snapshot import export_snapshot, snapshot_name
from crmlens.sources.tables import CrmTables
from crmlens.sources.workbooks import read_workbooks, write_workbooks
from tests.compare import normalised, spark_rows

SCHEMA = StructType(
    [
        StructField("grp", StringType()),
        StructField("phone", StringType()),
        StructField("n", LongType()),
        StructField("ts", TimestampNTZType()),
    ]
)


def test_workbook_round_trip_by_group(spark, tmp_path):
    # Made-up phones and names for the test, with a control character, a
    # leading zero, a decomposed accent and a NULL.
    rows = [
        ("a", "0912000001", 1, dt.datetime(2024, 1, 1, 8, 30)),
        ("a", "bad\x01text", 2, None),
        ("b", "Nguye\u0302\u0303n", None, dt.datetime(2025, 12, 31, 23, 59, 59)),
        ("b", None, 4, dt.datetime(2024, 2, 29)),
        (None, "+84 912 000 002", 5, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = str(tmp_path / "books")
    manifest = write_workbooks(df, out, by=["grp"], prefix="export", rows_per_file=1).collect()
    assert sum(r.rows for r in manifest) == 5
    assert all(os.path.exists(r.path) for r in manifest)
    back = read_workbooks(
        spark, out, StructType([f for f in SCHEMA.fields if f.name != "grp"] + [StructField("src", StringType())]),
        path_column="src",
    )
    got = normalised([r[:3] for r in spark_rows(back)])
    want = normalised([(p.replace("\x01", "") if p else p, n, ts) for _, p, n, ts in rows])
    assert got == want


def test_workbook_names_keep_similar_groups_apart(spark, tmp_path):
    df = spark.createDataFrame([("a b", 1), ("a_b", 2), ("a/b", 3), (None, 4)], "grp string, n bigint")
    manifest = write_workbooks(df, str(tmp_path / "g"), by=["grp"], prefix="p").collect()
    paths = {r.path for r in manifest}
    assert len(paths) == 4 and all(os.path.exists(p) for p in paths)


def test_workbook_missing_column_rejected(spark, tmp_path):
    df = spark.createDataFrame([("0912000001",)], "phone string")
    out = str(tmp_path / "one")
    write_workbooks(df, out).collect()
    with pytest.raises(Exception, match="cap"):
        read_workbooks(spark, out, assignment.SHEET_SCHEMA).collect()


def _ods(path: str) -> None:
    # A minimal hand-built OpenDocument sheet: a numeric phone (its leading
    # zero lost, as spreadsheets store it), a repeated cell and an empty row.
    content = """<?xml version="1.0" encoding="UTF-8"?>
<office:document-content xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0"
 xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0"
 xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0">
<office:body><office:spreadsheet><table:table table:name="S1">
<table:table-row><table:table-cell office:value-type="string"><text:p>Phone</text:p></table:table-cell>
<table:table-cell office:value-type="string"><text:p>cap</text:p></table:table-cell></table:table-row>
<table:table-row><table:table-cell office:value-type="float" office:value="912000001"/>
<table:table-cell office:value-type="string"><text:p> 2</text:p></table:table-cell></table:table-row>
<table:table-row table:number-rows-repeated="2"><table:table-cell office:value-type="string"
 table:number-columns-repeated="2"><text:p>x</text:p></table:table-cell></table:table-row>
<table:table-row><table:table-cell/></table:table-row>
</table:table><table:table table:name="S2"><table:table-row><table:table-cell office:value-type="string">
<text:p>other sheet</text:p></table:table-cell></table:table-row></table:table>
</office:spreadsheet></office:body></office:document-content>"""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        z.writestr("content.xml", content)
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_ods_first_sheet_as_text(spark, tmp_path):
    folder = tmp_path / "ods"
    folder.mkdir()
    _ods(str(folder / "sheet.ods"))
    rows = sorted(spark_rows(read_workbooks(spark, str(folder), assignment.SHEET_SCHEMA)))
    assert rows == [("912000001", " 2"), ("x", "x"), ("x", "x")]


def test_snapshot_skips_empty_and_stamps_name(spark, tmp_path):
    run_at = dt.datetime(2025, 3, 4, 5, 6, 7)
    base = str(tmp_path / "Data_Campaign")
    empty = spark.createDataFrame([], "phone string")
    assert export_snapshot(empty, base, run_at) is None
    assert not os.path.exists(snapshot_name(base, run_at))
    full = spark.createDataFrame([("09\x0b12",)], "phone string")
    path = export_snapshot(full, base, run_at)
    assert path.endswith("Data_Campaign_20250304_050607")
    assert spark_rows(spark.read.parquet(path)) == [("0912",)]


def test_campaign_order_extract(spark, odd, tmp_path):
    t = CrmTables(spark, odd)
    run_at = dt.datetime(2025, 1, 2, 3, 4, 5)
    path = shipments.export_campaign_orders(t.shipments, t.campaigns, t.deals, t.leads, str(tmp_path), run_at)
    expected = shipments.campaign_orders(t.shipments, t.campaigns, t.deals, t.leads)
    assert normalised(spark_rows(spark.read.parquet(path))) == normalised(spark_rows(expected))
    none = shipments.export_campaign_orders(
        t.shipments, t.campaigns, t.deals, t.leads, str(tmp_path / "none"), run_at, name="no such campaign"
    )
    assert none is None and not os.path.exists(tmp_path / "none")


def test_shipment_upsert_is_idempotent(spark, odd, tmp_path):
    t = CrmTables(spark, odd)
    path = str(tmp_path / "shipments")
    frozen = t.shipments.where(F.col("table_source") == shipments.FROZEN_SOURCE)
    today = t.shipments.where(F.col("table_source") == shipments.TODAY_SOURCE)
    shipments.upsert_shipments(spark, path, frozen)
    shipments.upsert_shipments(spark, path, today)
    table = shipments.shipment_table(path, t.shipments.select(*shipments.SHIPMENT_COLUMNS).schema)
    merged = normalised(spark_rows(table.current(spark)))
    assert merged == normalised(spark_rows(shipments.current_versions(t.shipments)))
    shipments.upsert_shipments(spark, path, today)  # the same input again
    shipments.upsert_shipments(spark, path, frozen.limit(50))  # a subset after the full merge
    assert normalised(spark_rows(table.current(spark))) == merged


def test_jdbc_options():
    plain = jdbc_options("jdbc:x://h/db", "SELECT id FROM t", connection={"user": "u"})
    assert plain["query"] == "SELECT id FROM t" and plain["user"] == "u" and "partitionColumn" not in plain
    part = jdbc_options("jdbc:x://h/db", "SELECT id FROM t", "id", 1, 1000, 8)
    assert part["dbtable"] == "(SELECT id FROM t) extract_q"
    assert (part["partitionColumn"], part["lowerBound"], part["upperBound"], part["numPartitions"]) == (
        "id", "1", "1000", "8",
    )
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", "SELECT 1", "id", None, None, 4)


def test_run_assignment_from_workbook(spark, tiny, tmp_path):
    sheet_dir = str(tmp_path / "sheet")
    write_workbooks(CrmTables(spark, tiny).phone_list, sheet_dir, prefix="phones").collect()
    sheet_file = [os.path.join(sheet_dir, f) for f in os.listdir(sheet_dir)][0]
    run_at = dt.datetime(2025, 6, 1, 12, 0, 0)
    manifest, counts = assignment.run_assignment(spark, sheet_file, tiny, str(tmp_path / "out"), run_at)
    assert [os.path.basename(r.path) for r in manifest] == ["phones_result_20250601_120000.xlsx"]
    result = read_workbooks(spark, str(tmp_path / "out"), StructType(
        [StructField(c, StringType()) for c in assignment.RESULT_COLUMNS]))
    sheet_rows = CrmTables(spark, tiny).phone_list.count()
    assert result.count() == sheet_rows
    assert sum(n for (dim, _), n in counts.items() if dim == "stage") == sheet_rows
    assert sum(n for (dim, _), n in counts.items() if dim == "isbuy") == sheet_rows


def test_sheet_dates_fail_when_malformed_and_drop_when_missing(spark, tmp_path):
    # A made-up hand-out sheet: one good date, one missing, one malformed.
    good = spark.createDataFrame(
        [("0912", "2024-01-02 10:00:00", "camp"), ("0913", None, "camp")], "phone string, ngay_chia string, campaign_name string"
    )
    schema = StructType(
        [StructField("phone", StringType()), StructField("ngay_chia", TimestampNTZType()),
         StructField("campaign_name", StringType())]
    )
    write_workbooks(good, str(tmp_path / "ok")).collect()
    rows = sorted(spark_rows(read_workbooks(spark, str(tmp_path / "ok"), schema)), key=lambda r: r[0])
    assert rows == [("0912", dt.datetime(2024, 1, 2, 10), "camp"), ("0913", None, "camp")]
    bad = spark.createDataFrame([("0914", "junk", "camp")], "phone string, ngay_chia string, campaign_name string")
    write_workbooks(bad, str(tmp_path / "bad")).collect()
    with pytest.raises(Exception):
        read_workbooks(spark, str(tmp_path / "bad"), schema).collect()
