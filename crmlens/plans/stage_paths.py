"""Which sequences of stages many deals go through, and how often those deals are won.

A pattern is held by a deal that goes through its stages in that order, whatever lies
between them.  Patterns grow by one stage at a time: each keeps what follows its first
match in every path, and the stages found there that enough deals share make the next ones.

Scale notes.  An automated deal may hold a large share of all moves, more than one task
can take.  So the moves are sorted by range, and each task shortens its piece of a path
before the pieces of a deal meet.  Only stages are left out that no pattern needs: no
common pattern is longer than the paths of all but a few deals, and a stage is needed only
if a pattern of that length can't be matched without it.  Equal paths, and equal rests
of paths, are counted as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.plans.funnel import FUNNEL_CATEGORY, SORT_HIGH, stage_dimension

PIECE = "owner_id bigint, created_time timestamp_ntz, id bigint, stages array<string>"


def _depth(stage: str, nearest: dict[str, int]) -> int:
    """Stages of the shortest pattern whose first match ends at this ``stage`` of a path.

    ``nearest`` keeps, for each stage met, the smallest depth since it was last met.
    """
    depth = nearest.get(stage, 0) + 1
    for other, least in nearest.items():
        if depth < least:
            nearest[other] = depth
    nearest[stage] = depth
    return depth


def needed(path: list[str], longest: int) -> list[int]:
    """Positions of a path that hold the same patterns of up to ``longest`` stages as all of it.

    The first and the last position always stay.
    """
    if len(path) <= longest:
        return list(range(len(path)))
    nearest = {}
    behind = [_depth(stage, nearest) for stage in reversed(path)][::-1]
    kept, nearest = [], {}
    for i, stage in enumerate(path):
        if nearest.get(stage, 0) + behind[i] <= longest or i in (0, len(path) - 1):
            _depth(stage, nearest)
            kept.append(i)
    return kept


def _pieces(longest: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns moves sorted by deal and time into one piece of path per deal, a stage directly after itself once."""

    def as_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        by_deal = rows.groupby("owner_id", sort=False)
        return by_deal.agg(created_time=("created_time", "first"), id=("id", "first"), stages=("stage_id", list)).reset_index()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unfinished = None  # the last deal of the batches so far, which may go on in the next
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if unfinished is None else pd.concat([unfinished.tail(1), batch], ignore_index=True)
            rows = rows[(rows.owner_id != rows.owner_id.shift()) | (rows.stage_id != rows.stage_id.shift())]
            if unfinished is not None:
                rows = pd.concat([unfinished, rows.iloc[1:]], ignore_index=True)
            last = rows.owner_id == rows.owner_id.iloc[-1]
            unfinished = rows[last]
            unfinished = unfinished.iloc[needed(unfinished.stage_id.tolist(), longest)]
            if not last.all():
                yield as_pieces(rows[~last])
        if unfinished is not None:
            yield as_pieces(unfinished)

    return run


def deal_paths(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, percent: int) -> DataFrame:
    """(rest, deals, won): the paths of the funnel's deals, with all patterns that ``percent`` % of the deals hold."""
    stages = stage_dimension(crm_stages)
    own = deals.where(F.col("category_id") == FUNNEL_CATEGORY).select(F.col("id").alias("owner_id"), "stage_id")
    sold = stages.where(F.col("sort") == SORT_HIGH).select(F.col("status_id").alias("stage_id"), F.lit(1).alias("won")).distinct()
    own = own.join(sold, "stage_id", "left").groupBy("owner_id").agg(F.coalesce(F.max("won"), F.lit(0)).alias("won"))
    listed = stages.select(F.col("status_id").alias("stage_id")).distinct()
    moves = stage_history.where("created_time IS NOT NULL").join(listed, "stage_id", "left_semi").select("owner_id", "created_time", "id", "stage_id")

    # Fewer deals than a pattern needs have more moves than this.
    rank = 1 - percent / 200
    lengths = moves.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n")).join(own, "owner_id", "left_semi")
    longest = lengths.agg(F.expr(f"percentile_disc({rank}) WITHIN GROUP (ORDER BY n)")).first()[0]
    longest = int(longest or 0)

    in_order = ["owner_id", "created_time", "id", "stage_id"]
    pieces = moves.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInPandas(_pieces(longest), PIECE)
    parts = pieces.groupBy("owner_id").agg(F.array_sort(F.collect_list(F.struct("created_time", "id", "stages"))).alias("p"))
    # A piece that begins with the stage in which the one before ends goes on in it.
    path = F.expr("""flatten(transform(p, (piece, i) -> if(
        i > 0 AND element_at(p[greatest(i - 1, 0)].stages, -1) = piece.stages[0],
        slice(piece.stages, 2, size(piece.stages)), piece.stages)))""")
    paths = parts.select("owner_id", path.alias("rest")).join(own, "owner_id")
    paths = paths.groupBy("rest").agg(F.count(F.lit(1)).alias("deals"), F.sum("won").alias("won"))

    @F.pandas_udf("array<string>")
    def shortened(paths: pd.Series) -> pd.Series:
        return paths.map(lambda path: [path[i] for i in needed(list(path), longest)])

    return paths.select(shortened("rest").alias("rest"), "deals", "won")


def common_paths(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, percent: int = 5) -> DataFrame:
    """Per pattern of two or more stages that ``percent`` % of the deals with a path hold: how many do, and how many of those are won.

    A path lists the stages of a deal's dated moves by time, then id.  Repeated moves
    change nothing, and a deal counts once for a pattern.
    """
    paths = deal_paths(crm_stages, deals, stage_history, percent).checkpoint()
    least = (paths.agg(F.sum("deals")).first()[0] or 0) * percent
    rests = paths.select(F.lit("").alias("path"), "rest", "deals", "won")
    levels = []
    while True:
        found = rests.select("*", F.explode(F.array_distinct("rest")).alias("stage"))
        counts = found.groupBy("path", "stage").agg(F.sum("deals").alias("deals"), F.sum("won").alias("won"))
        common = counts.where(F.col("deals") * 100 >= least).checkpoint()
        longer = F.when(F.col("path") == "", F.col("stage")).otherwise(F.concat_ws(" > ", "path", "stage"))
        levels.append(common.select(longer.alias("path"), F.lit(len(levels) + 1).cast("bigint").alias("length"), "deals", "won"))
        if common.isEmpty():
            break
        after = F.expr("slice(rest, CAST(array_position(rest, stage) AS INT) + 1, size(rest))")
        rests = found.join(common.select("path", "stage"), ["path", "stage"], "left_semi").select(longer.alias("path"), after.alias("rest"), "deals", "won")
        rests = rests.where(F.size("rest") > 0).groupBy("path", "rest").agg(F.sum("deals").alias("deals"), F.sum("won").alias("won")).checkpoint()
    patterns = reduce(DataFrame.unionByName, levels).where("length > 1")
    return patterns.withColumn("win_rate", F.col("won") / F.col("deals") * 100)
