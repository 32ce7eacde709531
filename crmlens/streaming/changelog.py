"""An upsert table kept as a change log partitioned by micro-batch id.

``write_batch`` writes the rows of one micro-batch into partition
``batch_id=<n>`` with dynamic partition overwrite: replaying a batch after a
failure replaces its partition instead of adding to it, which makes the sink
exactly-once together with the stream's checkpoint.  ``read_current`` returns
the newest row per key (the upserted table); ``read_all`` every row ever
written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

from crmlens.operators.relational import latest_per_key

BATCH_COLUMN = "batch_id"


class ChangelogTable:
    def __init__(self, path: str, schema: StructType, keys: Sequence[str] = ()):
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.select(*self.schema.fieldNames())
            .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path)
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        full = StructType(self.schema.fields + [StructField(BATCH_COLUMN, LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], full)

    def read_current(self, spark: SparkSession) -> DataFrame:
        """The newest row per key (the table as upserted so far)."""
        payload = [c for c in self.schema.fieldNames() if c not in self.keys]
        rows = self.read_all(spark)
        return latest_per_key(rows, self.keys, [F.col(BATCH_COLUMN)], payload).select(*self.schema.fieldNames())
