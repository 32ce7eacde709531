"""Streaming reads of tables that grow by new Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``glob``).

    Files are picked up oldest first; ``max_files_per_trigger`` bounds a
    micro-batch.  The schema is given, never inferred, so a stream starts
    before its first file arrives.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
