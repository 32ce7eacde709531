"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps with the
columns of ``docs``; the last returns the packed pieces.  ``run`` writes every
stage as Parquet to the shared work folder and reads it again, so a stage that
fails is repeated from its input alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm import jaccard, jobs, quality, toxicity
from crmlens.session import SMALL_BATCHES, spark_settings, work_dir
from crmlens.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """A stage that reads texts in small batches.

    The session keeps these settings, since the stage's result is computed when it is written.
    """

    @wraps(stage)
    def started(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        for key, value in SMALL_BATCHES.items():
            spark.conf.set(key, value)
        return stage(spark, docs, folder)

    return started


@in_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.keep_good(docs, "v1")


@in_small_batches
def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the network, learned from the folder's labels, doesn't find toxic."""
    network = toxicity.train_on(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), network) < 0.5)


@in_small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: that of the smallest id.

    Documents are told apart by id and text; of rows that repeat both, one stays.  The
    keys of linked or repeated documents are written first, so that Spark knows their
    size and leaves the texts where they are if they are few.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    groups = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.first("component_id").alias("component"), F.count(F.lit(1)).alias("n"))
    members = groups.join(keyed.groupBy("_key").agg(F.min("doc_id").alias("doc_id")), "_key")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    stays = first.select(F.col("first._key").alias("_key"), F.lit(True).alias("stays"))
    marked = members.join(stays, "_key", "left").where("stays IS NULL OR n > 1").select("_key", "stays")
    written = work_dir(spark, "near-duplicate-keys")
    marked.write.parquet(written)
    marked = spark.read.parquet(written)
    once = keyed.join(marked.select("_key"), "_key", "left_anti")
    repeated = keyed.join(marked.where("stays").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(repeated).select(docs.columns)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece in the training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    with spark_settings(spark, SMALL_BATCHES):
        for name, stage in STAGES:
            written = work_dir(spark, name.replace(" ", "-"))
            stage(spark, docs, folder).write.parquet(written)
            docs = spark.read.parquet(written)
    return docs
