"""Spreadsheet exports: whole or not at all, exact values, bounded memory.  All rows are made up for the test."""

import datetime as dt
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crmlens.plans.shipments import stack_snapshots
from crmlens.sources.workbook_folder import ExportWriter, WorkbookFolder
from crmlens.sources.workbooks import read_workbooks, write_workbooks
from tests.compare import normalised, spark_rows

SCHEMA = "phone string, n bigint, at timestamp_ntz"
ROWS = [
    (" 0912 ", 2**63 - 1, dt.datetime(2025, 1, 1, 23, 59, 59)),
    ("a\r\nb\tc\rd", -(2**63), None),
    ("Nguyễn <&> \"x\"", 2**53 + 1, None),
    (None, None, None),
    (None, None, None),
    ("", 0, None),
]
WANT = normalised([(phone or None, n, at) for phone, n, at in ROWS])


def test_exports_show_whole_or_not_at_all(spark, tmp_path):
    spark.dataSource.register(WorkbookFolder)
    folder = str(tmp_path / "sheets")
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    read = lambda: spark.read.format("workbooks").schema(SCHEMA).load(folder)
    df.write.format("workbooks").mode("append").option("rowsPerFile", 1).save(folder)
    assert normalised(spark_rows(read())) == WANT
    before = sorted(os.walk(folder))
    failing = df.withColumn("phone", F.when(F.col("n") != 0, F.col("phone")).when(F.col("n") == 0, F.raise_error(F.lit("broken"))))
    with pytest.raises(PySparkException):
        failing.write.format("workbooks").mode("append").save(folder)
    assert sorted(os.walk(folder)) == before
    df.limit(0).write.format("workbooks").mode("append").save(folder)
    df.write.format("workbooks").mode("append").save(folder)
    assert normalised(spark_rows(read())) == sorted(WANT * 2, key=repr)
    assert normalised(spark_rows(read_workbooks(spark, folder, df.schema))) == sorted(WANT * 2, key=repr)


def test_an_empty_folder_has_no_rows(spark, tmp_path):
    spark.dataSource.register(WorkbookFolder)
    assert spark.read.format("workbooks").schema(SCHEMA).load(str(tmp_path)).collect() == []


def test_group_workbooks_keep_every_row(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    manifest = write_workbooks(df, str(tmp_path / "all"), rows_per_file=4).collect()
    assert sorted((r.part, r.rows) for r in manifest) == [(0, 4), (1, 2)]
    assert normalised(spark_rows(read_workbooks(spark, str(tmp_path / "all"), df.schema))) == WANT


def test_rows_are_written_without_holding_them(tmp_path):
    def batches(n):
        for i in range(n):
            yield pa.record_batch({"phone": [f"09{i:04d}{k:04d}" for k in range(1_000)]})

    def peak(n):
        tracemalloc.start()
        ExportWriter(str(tmp_path), ["phone"], 10**6).write(batches(n))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1)
    assert peak(100) < 2 * peak(5)


def test_snapshots_of_another_shape_are_rejected(spark):
    frozen = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, phone string")
    today = spark.createDataFrame([("a", 1)], "phone string, id bigint")
    assert spark_rows(stack_snapshots(frozen, today)) == [(1, "a")] * 3
    for other in (today.withColumn("id", F.col("id").cast("string")), today.withColumnRenamed("id", "ID"), today.drop("id")):
        with pytest.raises(ValueError, match="differ"):
            stack_snapshots(frozen, other)
