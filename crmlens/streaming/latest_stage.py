"""Each phone's latest deal stage, kept current from three streams with keyed state.

Deals, contact phone fields and stage moves arrive as streams, in any order.
The answer for a phone is the furthest qualifying stage of its newest deal
(latest creation day, then highest id).  As deals, moves and phones only
accumulate, a phone's answer only grows in (day, deal id, furthest sort)
order, so it can be maintained incrementally by three chained streaming
aggregations, each keeping one small row per key in Spark's state store:

1. **Per deal**: its contact and creation day, and the furthest sort of its moves.
   An automated deal with very many moves is combined before the shuffle.
2. **Per contact**: its phones and its newest deal so far.
3. **Per phone**: the newest deal of all contacts with that phone (a placeholder
   phone shared by many is just one more group), upserted with its stage name
   into a change-log table.

Each query hands the keys that a micro-batch touched to the next in a change-log
table.  A batch that is repeated after a failure replaces its own rows; if the
next query has read them already, it reads them again, which changes no maximum
and no set.  Each query has its own checkpoint, so any of them can stop and
resume.  No watermark is set: late rows must count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from crmlens.functions.text import blank_as_null
from crmlens.plans.funnel import FUNNEL_CATEGORY, SORT_HIGH, SORT_LOW, stage_dimension, stage_names_by_sort
from crmlens.streaming.changelog import BATCH_COLUMN, ChangelogTable

BEST_DEAL = [StructField("day", DateType()), StructField("deal_id", LongType()), StructField("max_sort", LongType())]
SUMMARY_SCHEMA = StructType([StructField("contact_id", LongType()), *BEST_DEAL])
CANDIDATE_SCHEMA = StructType([StructField("phone", StringType()), *BEST_DEAL])
PHONE_STAGE_SCHEMA = StructType([StructField("phone", StringType()), StructField("stage_name", StringType())])


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def _handed_over(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream of the rows that another query writes to a change-log table, which need not exist yet."""
    return spark.readStream.schema(schema).option("ignoreMissingFiles", "true").parquet(f"{path}/{BATCH_COLUMN}=*")


def latest_deal_stage_streams(
    deal_stream: DataFrame,
    phone_stream: DataFrame,
    history_stream: DataFrame,
    crm_stages: DataFrame,
    table_path: str,
    work_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Run (or start) the three chained queries; results are upserted into ``table_path``.

    With the default trigger (``availableNow``) the queries run one after
    the other over everything that has arrived and have finished on return.
    With another trigger all three are started and keep running.
    """
    spark = deal_stream.sparkSession
    base, ckpt = work_path.rstrip("/"), checkpoint.rstrip("/")
    trigger = trigger or {"availableNow": True}
    one_shot = "availableNow" in trigger
    queries: list[StreamingQuery] = []

    def launch(writer) -> None:
        query = writer.trigger(**trigger).start()
        if one_shot:
            query.awaitTermination()
        queries.append(query)

    def hand_over(rows: DataFrame, schema: StructType, name: str, checkpoint_name: str) -> DataFrame:
        """Write what changes in ``rows`` and return it as a stream."""
        table = ChangelogTable(f"{base}/{name}", schema)
        launch(
            rows.writeStream.outputMode("update").foreachBatch(table.write_batch)
            .option("checkpointLocation", f"{ckpt}/{checkpoint_name}")
        )
        return _handed_over(spark, table.path, schema)

    owner = F.struct("contact_id", F.to_date("date_create").alias("day"))
    deals = deal_stream.where((F.col("category_id") == FUNNEL_CATEGORY) & F.col("contact_id").isNotNull()).select(
        F.col("id").alias("deal_id"), owner.alias("owner"), _null("bigint").alias("sort")
    )
    sorts = stage_dimension(crm_stages).where(F.col("sort").between(SORT_LOW, SORT_HIGH))
    sorts = sorts.groupBy(F.col("status_id").alias("stage_id")).agg(F.max("sort").alias("sort"))
    moves = history_stream.join(F.broadcast(sorts), "stage_id").select(
        F.col("owner_id").alias("deal_id"), _null("struct<contact_id: bigint, day: date>").alias("owner"), "sort"
    )
    per_deal = deals.unionByName(moves).groupBy("deal_id").agg(F.collect_set("owner").alias("owners"), F.max("sort").alias("max_sort"))
    summaries = per_deal.where("deal_id IS NOT NULL AND max_sort IS NOT NULL").select("deal_id", "max_sort", F.explode("owners").alias("owner"))
    summaries = hand_over(summaries.select("owner.*", "deal_id", "max_sort"), SUMMARY_SCHEMA, "deal_summaries", "deals")

    best = F.struct("day", "deal_id", "max_sort")
    phones = phone_stream.where((F.col("entity_id") == "CONTACT") & (F.col("type_id") == "PHONE")).select(
        F.col("element_id").alias("contact_id"), blank_as_null("value").alias("phone"),
        _null("struct<day: date, deal_id: bigint, max_sort: bigint>").alias("deal"),
    )
    per_contact = (
        summaries.select("contact_id", _null("string").alias("phone"), best.alias("deal"))
        .unionByName(phones.where("contact_id IS NOT NULL AND phone IS NOT NULL"))
        .groupBy("contact_id")
        .agg(F.collect_set("phone").alias("phones"), F.max("deal").alias("deal"))
    )
    candidates = per_contact.where("deal IS NOT NULL").select(F.explode("phones").alias("phone"), "deal.*")
    candidates = hand_over(candidates, CANDIDATE_SCHEMA, "phone_candidates", "contacts")

    newest = candidates.groupBy("phone").agg(F.max(best).alias("best"))
    names = stage_names_by_sort(crm_stages).withColumnRenamed("sort", "max_sort")
    table = ChangelogTable(table_path, PHONE_STAGE_SCHEMA, keys=["phone"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("phone", F.col("best.max_sort").alias("max_sort")).join(
            names, "max_sort", "left"
        )
        table.write_batch(rows.select("phone", "stage_name"), batch_id)

    launch(newest.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{ckpt}/phones"))
    return queries


def read_latest_deal_stage(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted (phone, stage_name) table."""
    return ChangelogTable(table_path, PHONE_STAGE_SCHEMA, keys=["phone"]).read_current(spark)
