"""What each campaign contributes to won orders when phones are handed out several times.

A phone's hand-outs up to an order, since the one before, are a won journey; those
after its last order are a lost one.  The journeys make a Markov chain: from the
start through the campaigns to won or lost, each step as likely as it was often.
A campaign's removal effect is the share of won journeys that would be lost if every
visit to it ended there.

Scale notes.  One placeholder phone may have a large part of all hand-outs.  So the
order that closes a hand-out, and the number of each hand-out within its phone,
come from range-partitioned sorts, and a hand-out meets the next one by phone and
number.  The chain that reaches the driver has a row per two campaigns at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.operators.relational import rank_within, suffix_min_within

#: States beside the campaigns, which are numbered from 0.
START, WON, LOST = -1, -2, -3
SMALLEST_EFFECT = 1e-9


def closed_touches(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """(phone, campaign_name, closed, nth): each touch, the order that closes it (null if none), and its number within the phone.

    Hand-outs without a phone, time or campaign are no touches; repeated ones count once.
    """
    has_phone = F.col("phone") != ""
    touches = handouts.where(has_phone & F.col("ngay_chia").isNotNull() & F.col("campaign_name").isNotNull())
    touches = touches.select("phone", F.col("ngay_chia").alias("time"), "campaign_name").distinct()
    orders = won_orders.where(has_phone & F.col("current_order_date").isNotNull())
    orders = orders.select("phone", F.col("current_order_date").alias("time"), F.col("current_order_date").alias("order"))
    # Of one time, touches come first, so an order closes them.
    timeline = touches.withColumn("kind", F.lit(0)).unionByName(orders.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    closed = suffix_min_within(timeline, ["phone"], [F.col("time").asc(), F.col("kind").asc()], "order", "closed").where("kind = 0")
    ranked = rank_within(closed, ["phone"], [F.col("time").asc(), F.col("campaign_name").asc()], "nth")
    return ranked.select("phone", "campaign_name", "closed", "nth")


def removal_effects(steps: pd.DataFrame, campaigns: int) -> np.ndarray:
    """Removal effect of every campaign, from the number ``n`` of steps ``a`` -> ``b`` between states.

    A journey is lost by the removal of a campaign if it visits it and is won
    afterwards, so the effect is the chance of a visit times the chance of winning from
    there, over the chance of winning at all.
    """
    size = campaigns + 1  # the start is the last row
    counts = np.zeros((size, size + 2))
    column = steps.b.replace({WON: size, LOST: size + 1})
    np.add.at(counts, (steps.a.replace({START: campaigns}), column), steps.n)
    chances = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(size) - chances[:, :size])  # how often each state is visited from each
    won = visits @ chances[:, size]
    if won[-1] <= 0:
        return np.zeros(campaigns)
    effects = visits[-1, :-1] / np.diag(visits)[:-1] * won[:-1] / won[-1]
    return np.where(effects < SMALLEST_EFFECT, 0, effects)


def campaign_order_shares(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Per campaign: journeys and won journeys with it, its removal effect, and its share of the won journeys."""
    touches = closed_touches(handouts, won_orders).checkpoint()
    counts = touches.select("phone", "closed", "campaign_name").distinct().groupBy("campaign_name").agg(F.count(F.lit(1)).alias("journeys"), F.count("closed").alias("won_journeys"))

    after = touches.select("phone", (F.col("nth") - 1).alias("nth"), F.col("campaign_name").alias("next"), F.col("closed").alias("next_closed"), F.lit(True).alias("more"))
    pairs = touches.join(after, ["phone", "nth"], "left")
    same = F.col("more") & F.col("closed").eqNullSafe(F.col("next_closed"))
    end = F.when(F.col("closed").isNotNull(), WON).otherwise(LOST)
    step = lambda a, b, a_end=None, b_end=None: F.struct(*[
        (F.lit(None).cast(kind) if value is None else value).alias(name)
        for name, value, kind in (("a", a, "string"), ("b", b, "string"), ("a_end", a_end, "int"), ("b_end", b_end, "int"))
    ])
    here, following = F.col("campaign_name"), F.col("next")
    begins = step(None, following, a_end=F.lit(START))
    onward = F.when(same, F.array(step(here, following)))
    # The first touch of a phone begins a journey, and so does one after the end of another.
    last = F.when(F.col("more"), F.array(step(here, None, b_end=end), begins)).otherwise(F.array(step(here, None, b_end=end)))
    first = F.when(F.col("nth") == 1, F.array(step(None, here, a_end=F.lit(START)))).otherwise(F.array().cast("array<struct<a:string,b:string,a_end:int,b_end:int>>"))
    steps = pairs.select(F.explode(F.concat(first, F.coalesce(onward, last))).alias("s")).groupBy("s.a", "s.b", "s.a_end", "s.b_end").agg(F.count(F.lit(1)).alias("n"))

    found = steps.toPandas()
    names = sorted(set(found.a.dropna()) | set(found.b.dropna()))
    number = {name: i for i, name in enumerate(names)}
    state = lambda name, other: found[name].map(number).fillna(found[other]).astype(int)
    effects = removal_effects(pd.DataFrame({"a": state("a", "a_end"), "b": state("b", "b_end"), "n": found.n}), len(names))
    won = int(found.n[found.b_end == WON].sum())
    orders = effects / effects.sum() * won if effects.any() else effects
    rows = list(zip(names, effects.tolist(), orders.tolist(), strict=True))
    shares = touches.sparkSession.createDataFrame(rows, "campaign_name string, removal_effect double, orders double")
    return counts.join(shares, "campaign_name")
