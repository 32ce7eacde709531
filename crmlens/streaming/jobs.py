"""Incremental jobs on Structured Streaming.

* :func:`funnel_milestones_stream` keeps per-deal milestones current while
  stage moves stream in (a stateful streaming aggregation, update mode).
* :func:`crmlens.streaming.latest_stage.latest_deal_stage_streams` keeps each
  phone's latest deal stage current while deals, phone fields and stage moves
  stream in, in any order (three chained queries with keyed state).
* :func:`campaign_orders_stream` appends paid shipments of one campaign as
  shipment versions arrive (stateless, exactly-once file sink).
* :func:`weekly_conversion_stream` maintains weekly hand-out and order counts
  while both sheets stream in.
* :func:`overdue_leads_stream` keeps the list of leads that nobody called in time
  while leads and calls stream in, in any order.

No watermark is set: late rows must still count, so per-key state is kept
for as long as the key exists (one small row per deal, phone or week).
Every sink is idempotent per micro-batch and progress is checkpointed, so a
query restarted after a stop resumes with no lost or double-counted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from crmlens.functions.dates import week_label, week_start
from crmlens.functions.numbers import percent_or_null
from crmlens.plans import shipments as shipment_plans
from crmlens.plans.funnel import LEVELS, level_columns, milestone_rows, qualifying_stages
from crmlens.streaming.changelog import ChangelogTable

MILESTONE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("phone", StringType()),
        StructField("stage_id", StringType()),
        StructField("camp_level2", StringType()),
        *[StructField(f"l{k}", TimestampNTZType()) for k in LEVELS],
        StructField("date_create", DateType()),
        StructField("max_deal_stage_sort", LongType()),
    ]
)
WEEK_COUNT_SCHEMA = StructType(
    [StructField("week_start", DateType()), StructField("l5", LongType()), StructField("l8", LongType())]
)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# Funnel milestones ----------------------------------------------------------------------------


def funnel_milestones_stream(
    history: DataFrame,
    crm_stages: DataFrame,
    deals: DataFrame,
    contact_phones: DataFrame,
    campaigns: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert (deal, phone) milestone rows into ``table_path`` as stage moves arrive.

    The streaming aggregate keeps, per deal, the earliest time at each level
    and the furthest sort; min and max ignore repeated rows and take late
    rows into account whenever they arrive.  Each micro-batch's updated deals
    are expanded to their phones (static tables) and upserted.
    """
    owners = deals.select(F.col("id").alias("owner_id"), F.col("category_id").alias("deal_category"))
    moves = (
        history.select("owner_id", "stage_id", "created_time")
        .join(owners, "owner_id")
        .join(qualifying_stages(crm_stages), ["stage_id", "deal_category"])
    )
    per_deal = moves.groupBy("owner_id").agg(
        *level_columns(F.col("sort"), F.col("created_time")), F.max("sort").alias("max_deal_stage_sort")
    )
    table = ChangelogTable(table_path, MILESTONE_SCHEMA, keys=["id", "phone"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(milestone_rows(batch, deals, contact_phones, campaigns), batch_id)

    writer = per_deal.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, trigger)


def read_milestones(spark: SparkSession, table_path: str) -> DataFrame:
    return ChangelogTable(table_path, MILESTONE_SCHEMA, keys=["id", "phone"]).read_current(spark)


# Campaign orders ----------------------------------------------------------------------------


def campaign_orders_stream(
    shipment_stream: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    leads: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    group: str = shipment_plans.DEMO_CAMPAIGN_GROUP,
    name: str = shipment_plans.DEMO_CAMPAIGN_NAME,
) -> StreamingQuery:
    """Append (phone, current_order_date) rows of the campaign's paid shipments.

    Stateless: each shipment version is filtered and joined with the static
    campaign, deal and lead tables as it arrives.  The Parquet file sink
    commits each micro-batch exactly once through its own log.
    """
    rows = shipment_plans.campaign_orders(shipment_stream, campaigns, deals, leads, group, name)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return _start(writer, checkpoint, trigger)


# Weekly conversion --------------------------------------------------------------------------


def weekly_conversion_stream(
    handout_stream: DataFrame,
    order_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert per-week hand-out and order counts as both sheets stream in.

    A week's order count is kept in state even before its first hand-out,
    so early orders count once the week appears in the report.
    """
    handout_weeks = handout_stream.where(F.col("ngay_chia").isNotNull()).select(
        week_start("ngay_chia").alias("week_start"), F.lit(1).alias("h"), F.lit(0).alias("o")
    )
    order_weeks = order_stream.where(F.col("current_order_date").isNotNull()).select(
        week_start("current_order_date").alias("week_start"), F.lit(0).alias("h"), F.lit(1).alias("o")
    )
    counts = handout_weeks.unionByName(order_weeks).groupBy("week_start").agg(
        F.sum("h").cast("bigint").alias("l5"), F.sum("o").cast("bigint").alias("l8")
    )
    table = ChangelogTable(table_path, WEEK_COUNT_SCHEMA, keys=["week_start"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, trigger)


def read_weekly_conversion(spark: SparkSession, table_path: str) -> DataFrame:
    current = ChangelogTable(table_path, WEEK_COUNT_SCHEMA, keys=["week_start"]).read_current(spark)
    return current.where(F.col("l5") > 0).select(
        "week_start", week_label("week_start").alias("week_label"), "l5", "l8", percent_or_null("l8", "l5").alias("tlc")
    )


# Overdue leads --------------------------------------------------------------------------------

CALL_WITHIN_HOURS = 24
LEAD_DAY_SCHEMA = StructType(
    [
        StructField("lead_id", LongType()),
        StructField("day", DateType()),
        StructField("uf_distributed_date", TimestampNTZType()),
        StructField("uf_crm_distributor", StringType()),
        StructField("called", BooleanType()),
        StructField("clock", TimestampNTZType()),
    ]
)


def _deadline() -> Column:
    return F.col("uf_distributed_date") + F.make_interval(hours=F.lit(CALL_WITHIN_HOURS))


def overdue_leads_stream(
    lead_stream: DataFrame, call_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert per distributed lead whether it was called in time, and the clock, as leads and calls stream in.

    The time to call spans two calendar days, so one streaming aggregate per lead and
    day is enough: on the first day a call counts if the *latest* one is not before the
    distribution, on the second if the *earliest* one is before the deadline.  Calls
    that come before their lead wait as these two times.  Neither order nor repeats
    change anything, and a late call turns its lead's row.

    The clock is the latest call of all.  Its one key is combined before the shuffle.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    first_day, no_time = F.to_date("uf_distributed_date"), nothing("timestamp_ntz")
    leads = lead_stream.where("uf_distributed_date IS NOT NULL").select(
        F.col("id").alias("lead_id"),
        F.explode(F.array(first_day, F.date_add(first_day, 1))).alias("day"),
        F.struct(F.col("uf_distributed_date").alias("time"), F.col("uf_crm_distributor").alias("by")).alias("lead"),
        no_time.alias("call"),
        no_time.alias("clock"),
    )
    time, row = F.col("start_time"), ("lead_id", "day", "call", "clock")
    own, tick = (
        F.struct(*[value.alias(name) for name, value in zip(row, values, strict=True)])
        for values in ((F.col("lead_id"), F.to_date(time), time, no_time), (nothing("bigint"), nothing("date"), no_time, time))
    )
    counts = (F.col("direction") == "OUT") & F.col("lead_id").isNotNull()
    calls = (
        call_stream.where("start_time IS NOT NULL")
        .select(F.explode(F.when(counts, F.array(own, tick)).otherwise(F.array(tick))).alias("row"))
        .select("row.*", nothing("struct<time:timestamp_ntz,by:string>").alias("lead"))
    )
    per_day = leads.unionByName(calls).groupBy("lead_id", "day").agg(
        F.max("lead").alias("lead"), F.min("call").alias("first"), F.max("call").alias("last"), F.max("clock").alias("clock")
    )
    table = ChangelogTable(table_path, LEAD_DAY_SCHEMA, keys=["lead_id", "day"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("lead IS NOT NULL OR clock IS NOT NULL").select(
            "lead_id", "day", "clock", F.col("lead.time").alias("uf_distributed_date"), F.col("lead.by").alias("uf_crm_distributor"), "first", "last"
        )
        in_time = F.when(F.col("day") == first_day, F.col("last") >= F.col("uf_distributed_date")).otherwise(F.col("first") < _deadline())
        table.write_batch(rows.withColumn("called", F.coalesce(in_time, F.lit(False))), batch_id)

    writer = per_day.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, trigger)


def read_overdue_leads(spark: SparkSession, table_path: str) -> DataFrame:
    """The work list: distributed leads whose deadline has passed without a call."""
    rows = ChangelogTable(table_path, LEAD_DAY_SCHEMA, keys=["lead_id", "day"]).read_current(spark)
    now = rows.where("clock IS NOT NULL").agg(F.max("clock").alias("now")).first().now
    per_lead = rows.where("lead_id IS NOT NULL").groupBy("lead_id").agg(
        F.max("uf_crm_distributor").alias("uf_crm_distributor"),
        F.max("uf_distributed_date").alias("uf_distributed_date"),
        F.bool_or("called").alias("called"),
    )
    listed = per_lead.where(~F.col("called")).withColumn("deadline", _deadline()).drop("called")
    return listed.where(F.col("deadline") <= F.lit(now).cast("timestamp_ntz"))
