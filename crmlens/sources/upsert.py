"""A table upserted by key, which rewrites only the parts that new rows touch.

Rows lie in buckets by a hash of their key.  A merge reads the newest copy of the
buckets that occur in the new rows, keeps one row per key with the caller's rule,
and writes these buckets as ``<path>/version=<n>/bucket=<b>``.  Readers take every
bucket from its newest version with a ``_SUCCESS`` file, which Spark writes last.
So a merge that stops half way is invisible and the next one overwrites it;
running a merge again, or merging the same rows twice, leaves the same content.
Old versions stay for audit and roll-back; removing them is left to the table's
owner, who must keep the newest copy of each bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    """``buckets`` must stay the same for the life of a table; choose it so that one bucket is about 1 GB."""

    def __init__(
        self, path: str, schema: StructType, key: str, merge_rule: Callable[[DataFrame], DataFrame], buckets: int = 64
    ):
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge_rule = merge_rule
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def _found(self, spark: SparkSession, pattern: str) -> list[str]:
        """Paths below the table's that match, relative to it."""
        context = spark.sparkContext
        wanted = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = wanted.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(wanted) or []
        return ["/".join(str(f.getPath()).split("/")[-2:]) for f in found]

    def _committed(self, spark: SparkSession) -> set[int]:
        return {int(p.split("/")[0].partition("=")[2]) for p in self._found(spark, "version=*/_SUCCESS")}

    def latest_version(self, spark: SparkSession) -> int:
        """The newest version whose write was committed; 0 before the first merge."""
        return max(self._committed(spark), default=0)

    def current(self, spark: SparkSession, only: Iterable[int] | None = None) -> DataFrame:
        """The table as of its newest version (empty before the first merge), or ``only`` some of its buckets."""
        committed, newest = self._committed(spark), {}
        for folder in self._found(spark, "version=*/bucket=*"):
            version, bucket = (int(part.partition("=")[2]) for part in folder.split("/"))
            if version in committed:
                newest[bucket] = max(version, newest.get(bucket, 0))
        wanted = newest.keys() if only is None else newest.keys() & set(only)
        if not wanted:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/version={newest[b]}/bucket={b}" for b in sorted(wanted)])

    def merge(self, spark: SparkSession, updates: DataFrame) -> int:
        """Upsert ``updates``; returns the version written."""
        names, version = self.schema.fieldNames(), self.latest_version(spark) + 1
        touched = [row.bucket for row in updates.select(self.bucket).distinct().collect()]
        combined = self.current(spark, touched).unionByName(updates.select(*names))
        merged = self.merge_rule(combined).select(*names, self.bucket).hint("rebalance", "bucket")
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket")
        writer.parquet(f"{self.path}/version={version}")
        return version
