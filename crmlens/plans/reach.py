"""Distinct phones of a campaign in any period, from stored summaries of single days.

A day's summary is its rows and a sketch of its phones (HyperLogLog).  Sketches merge
without counting a phone twice, so any period is answered from its days alone, and
the sheet isn't read again.  With PRECISION 14 an estimate has a standard error of
0.8 %, and few phones are counted exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.functions.dates import day_of
from crmlens.functions.text import blank_as_null

PRECISION = 14
PERIOD_MONTHS = (1, 3, 12)


def daily_reach(handouts: DataFrame) -> DataFrame:
    """(campaign_name, day, rows, phones): the summary to store; ``phones`` is a sketch.

    Undated rows are left out; missing phones count as rows only.
    """
    return handouts.where("ngay_chia IS NOT NULL").groupBy("campaign_name", day_of("ngay_chia").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(blank_as_null("phone"), PRECISION).alias("phones")
    )


def _distinct(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("bigint")


def reach_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(campaign_name, rows, phones) from the first to the last day, from stored summaries."""
    days = daily.where(F.col("day").between(first, last))
    return days.groupBy("campaign_name").agg(F.sum("rows").alias("rows"), _distinct(F.col("phones")).alias("phones"))


def campaign_reach_periods(daily: DataFrame) -> DataFrame:
    """Per campaign and month with hand-outs: rows, and phones in the 1, 3 and 12 months that end with it."""
    month = F.trunc("day", "month")
    monthly = daily.groupBy("campaign_name", month.alias("own")).agg(F.sum("rows").alias("rows"), F.hll_union_agg("phones").alias("phones"))
    later = F.posexplode(F.sequence("own", F.add_months("own", max(PERIOD_MONTHS) - 1), F.make_ym_interval(months=F.lit(1))))
    ended = monthly.select("campaign_name", "rows", "phones", later.alias("age", "month"))
    within = {f"phones_{n}m": _distinct(F.when(F.col("age") < n, F.col("phones"))).alias(f"phones_{n}m") for n in PERIOD_MONTHS}
    counts = ended.groupBy("campaign_name", "month").agg(F.sum(F.when(F.col("age") == 0, F.col("rows"))).alias("rows"), *within.values())
    return counts.where("rows IS NOT NULL")
