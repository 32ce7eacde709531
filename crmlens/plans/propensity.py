"""How likely phones are to buy soon after a hand-out, judged by their use of the learning app.

The chance is learned from earlier hand-outs: at several past moments, what a phone had
done in the app by then is set against whether its next hand-out brought an order in
time.  All of these outcomes lie before the moment to score for, so later rows change no
score.

Scale notes.  One pass over the sessions gives the use before every moment, combined per
phone before the shuffle, so a shop's tablet with very many sessions is one row.  Use is
measured in doublings, so there are few different cases; the model learns from their
counts, whose number doesn't grow with the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_TIME = dt.datetime(2025, 10, 1)
#: Hand-outs up to this many days after a moment are judged by what was known at the moment.
HANDOUT_DAYS = 60
#: An order within this many days is due to the hand-out.
ORDER_DAYS = 21
#: Past moments to learn from, each before the hand-outs that the next one looks at.
MOMENTS = 4
#: What a session shows, summed over the days before a moment (from, to).
MEASURES = ("price_views", "lessons_done")
PERIODS = ((0, 30), (30, 90), (90, 240))
USE = [f"{measure}_{start}" for measure in MEASURES for start, _ in PERIODS]


def _time(moment: dt.datetime, days: int = 0) -> Column:
    return F.lit((moment + dt.timedelta(days=days)).isoformat(sep=" ")).cast("timestamp_ntz")


def app_use(app_sessions: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Per phone and for each moment, as ``at_<number>``: doublings of each measure in each period before it."""
    known = app_sessions.where((F.col("phone") != "") & (F.col("start_time") < _time(max(moments))))
    sessions = known.groupBy("phone", "id").agg(*[F.first(c).alias(c) for c in ("start_time", *MEASURES)])  # some are delivered twice

    def before(moment: dt.datetime) -> Column:
        sums = []
        for measure in MEASURES:
            for start, end in PERIODS:
                inside = (F.col("start_time") >= _time(moment, -end)) & (F.col("start_time") < _time(moment, -start))
                total = F.coalesce(F.sum(F.when(inside, F.greatest(F.col(measure), F.lit(0)))), F.lit(0))
                sums.append(F.floor(F.log2(total + 1)).cast("int").alias(f"{measure}_{start}"))
        return F.struct(*sums)

    return sessions.groupBy("phone").agg(*[before(moment).alias(f"at_{i}") for i, moment in enumerate(moments)])


def outcomes(handouts: DataFrame, won_orders: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Per phone and for each moment, as ``bought_<number>``: whether the first hand-out after it brought an order; null without one."""
    time, order = F.col("ngay_chia"), F.col("current_order_date")
    first = handouts.where(F.col("phone") != "").groupBy("phone").agg(*[
        F.min(F.when((time >= _time(m)) & (time < _time(m, HANDOUT_DAYS)), time)).alias(f"first_{i}") for i, m in enumerate(moments)
    ])
    in_time = [(order >= F.col(f"first_{i}")) & (order < F.col(f"first_{i}") + F.expr(f"INTERVAL {ORDER_DAYS} DAYS")) for i in range(len(moments))]
    bought = won_orders.select("phone", "current_order_date").join(first, "phone").groupBy("phone").agg(
        *[F.max(within).alias(f"in_time_{i}") for i, within in enumerate(in_time)]
    )
    return first.join(bought, "phone", "left").select("phone", *[
        F.when(F.col(f"first_{i}").isNotNull(), F.coalesce(f"in_time_{i}", F.lit(False)).cast("int")).alias(f"bought_{i}") for i in range(len(moments))
    ])


def purchase_propensity(
    phone_list: DataFrame, handouts: DataFrame, won_orders: DataFrame, app_sessions: DataFrame, score_time: dt.datetime = SCORE_TIME
) -> DataFrame:
    """(phone, score) for each phone of the list and each handed out from ``score_time`` on.

    The score is the estimated chance, from 0 to 1, that a hand-out soon after
    ``score_time`` brings an order within 21 days.  Phones compare as exact text; those
    that never used the app share one score.  Without any hand-outs to learn from, every
    score is 0.5.
    """
    past = [score_time - dt.timedelta(days=ORDER_DAYS + HANDOUT_DAYS * (i + 1)) for i in range(MOMENTS)]
    use = app_use(app_sessions, [score_time, *past]).checkpoint()
    unused = [F.coalesce(c, F.lit(0)).alias(c) for c in USE]

    known = outcomes(handouts, won_orders, past).join(use, "phone", "left")
    seen = F.explode(F.array(*[
        F.struct(F.col(f"bought_{i}").alias("bought"), *[F.col(f"at_{i + 1}.{c}").alias(c) for c in USE]) for i in range(MOMENTS)
    ]))
    cases = known.select(seen.alias("case")).select("case.*").where("bought IS NOT NULL").select("bought", *unused)
    # One made-up case of each outcome, so that both are always there.
    spark = phone_list.sparkSession
    both = spark.range(2).select(F.col("id").cast("int").alias("bought"), *[F.lit(0).alias(c) for c in USE])
    counts = cases.unionByName(both).groupBy("bought", *USE).agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = counts.orderBy("bought", *USE).coalesce(1)
    model = LogisticRegression(labelCol="bought", weightCol="n", regParam=0.001).fit(VectorAssembler(inputCols=USE, outputCol="features").transform(counts))

    weights = zip(USE, model.coefficients.toArray().tolist(), strict=True)
    log_odds = reduce(Column.__add__, [F.col(c) * F.lit(weight) for c, weight in weights], F.lit(float(model.intercept)))
    asked = phone_list.select("phone").unionByName(handouts.where(F.col("ngay_chia") >= _time(score_time)).select("phone"))
    scored = asked.where(F.col("phone") != "").distinct().join(use.select("phone", "at_0.*"), "phone", "left").select("phone", *unused)
    return scored.select("phone", F.round(1 / (1 + F.exp(-log_odds)), 9).alias("score"))
