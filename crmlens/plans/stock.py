"""Deals in each funnel stage at the end of every day.

A deal's stay in a stage is two changes: one more deal on the day it comes, one
less on the day it leaves.  Summed up over the days they give the stock, so no
table has a row per deal and day.

Scale notes.  Moves are dealt out by deal and day and then reduced to the last of each
day, so an automated deal with very many moves is spread over its days and has at most one
row a day after that.  Few moves share a deal and a day, so combining them before the
shuffle would only sort all that a task reads.  All that follows is as large as the calendar times the stage list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.functions.dates import day_of
from crmlens.plans.funnel import FUNNEL_CATEGORY, stage_dimension


def deal_moves(deals: DataFrame, stage_history: DataFrame, deal_last_moves: DataFrame, category: int = FUNNEL_CATEGORY) -> DataFrame:
    """(deal_id, time, last, id, stage_id): all dated moves of the category's deals.

    The move into a deal's current stage is taken from ``deal_last_moves`` (``last``),
    as the history may lack it.
    """
    own = deals.where(F.col("category_id") == category).select(F.col("id").alias("deal_id"), "stage_id")
    past = stage_history.where("created_time IS NOT NULL").select(
        F.col("owner_id").alias("deal_id"), F.col("created_time").alias("time"), F.lit(False).alias("last"), "id", "stage_id"
    )
    latest = deal_last_moves.where("moved_time IS NOT NULL").join(own, "deal_id")
    return past.join(own.select("deal_id"), "deal_id", "left_semi").unionByName(
        latest.select("deal_id", F.col("moved_time").alias("time"), F.lit(True).alias("last"), F.lit(None).cast("bigint").alias("id"), "stage_id")
    )


def funnel_daily_stock(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, deal_last_moves: DataFrame) -> DataFrame:
    """Per day and stage with deals in it: day, stage (its id), stage_name, sort, deals.

    At a day's end a deal is where its latest move up to then put it; of equal times
    the move into its current stage counts, then the higher history id.  Days run
    from the first to the last with a move; a day without moves repeats the one before.
    """
    moves = deal_moves(deals, stage_history, deal_last_moves)
    moves = moves.withColumn("day", day_of("time")).repartition("deal_id", "day")
    ends = moves.groupBy("deal_id", "day").agg(F.max(F.struct("time", "last", "id", "stage_id")).alias("end"))
    left = F.lead("day").over(Window.partitionBy("deal_id").orderBy("day"))
    stays = ends.select(F.col("end.stage_id").alias("status_id"), "day", left.alias("left"))
    change = F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("left").alias("day"), F.lit(-1).alias("n"))))
    changes = stays.select("status_id", change.alias("c")).where("c.day IS NOT NULL").groupBy("status_id", "c.day").agg(F.sum("c.n").alias("n"))

    in_stage = Window.partitionBy("status_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_stage), 1), F.max("day").over(Window.partitionBy()))
    levels = changes.select("status_id", "day", F.sum("n").over(in_stage).alias("deals"), until.alias("until")).where("deals > 0")
    days = levels.select("status_id", F.explode(F.sequence("day", "until")).alias("day"), "deals")
    stages = stage_dimension(crm_stages).select("status_id", F.col("id").alias("stage"), "stage_name", "sort")
    return days.join(stages, "status_id").select("day", "stage", "stage_name", "sort", "deals")
