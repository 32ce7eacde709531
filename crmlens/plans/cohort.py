"""Cohort conversion: hand-outs that turn into orders within 7, 14 and 21 days.

A cohort is (hand-out week, campaign).  A hand-out converts within d days
when a won order of the identical phone and the identical campaign is dated
at or after the hand-out and less than d days later.

Rather than pairing every hand-out with every order of its phone (which a
shared placeholder phone would blow up quadratically), hand-outs and orders
are stacked into one time line per (phone, campaign), and each hand-out takes
the first order time at or after it with a skew-safe suffix minimum.  One
such time answers all three horizons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.functions.dates import week_start
from crmlens.functions.numbers import percent_or_null
from crmlens.operators.relational import suffix_min_within

HORIZON_DAYS = (7, 14, 21)


def _valid_key(phone, campaign):
    return phone.isNotNull() & (phone != "") & campaign.isNotNull()


def next_order_after_handout(handouts: DataFrame, won_orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Dated hand-outs with ``next_order``: the first matching order time at or after them.

    ``carry`` names further hand-out columns to keep on each row.
    """
    carry = list(carry)
    dated = handouts.where(F.col("ngay_chia").isNotNull()).select(
        "phone", "campaign_name", "ngay_chia", F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("order_time"), *carry,
    )
    keyed = dated.where(_valid_key(F.col("phone"), F.col("campaign_name")))
    unkeyed = dated.where(~F.coalesce(_valid_key(F.col("phone"), F.col("campaign_name")), F.lit(False)))
    orders = won_orders.where(
        F.col("current_order_date").isNotNull() & _valid_key(F.col("phone"), F.col("campaign"))
    ).select(
        "phone",
        F.col("campaign").alias("campaign_name"),
        F.col("current_order_date").alias("ngay_chia"),
        F.lit(1).alias("kind"),
        F.col("current_order_date").alias("order_time"),
        *[F.lit(None).cast(handouts.schema[c].dataType).alias(c) for c in carry],
    )
    # Hand-outs sort before orders of the same instant, so an order at the
    # hand-out's own time counts.
    timeline = suffix_min_within(
        keyed.unionByName(orders),
        ["phone", "campaign_name"],
        [F.col("ngay_chia").asc(), F.col("kind").asc()],
        "order_time",
        "next_order",
    ).where(F.col("kind") == 0)
    return timeline.select("campaign_name", "ngay_chia", "next_order", *carry).unionByName(
        unkeyed.select("campaign_name", "ngay_chia", F.lit(None).cast("timestamp_ntz").alias("next_order"), *carry)
    )


def cohort_conversion(
    handouts: DataFrame, won_orders: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Per (hand-out week, campaign): hand-outs and how many converted within each horizon."""
    rows = next_order_after_handout(handouts, won_orders)
    converted = {
        d: F.col("next_order").isNotNull() & (F.col("next_order") < F.col("ngay_chia") + F.make_interval(days=F.lit(d)))
        for d in horizons
    }
    counts = rows.groupBy(week_start("ngay_chia").alias("week_start"), "campaign_name").agg(
        F.count(F.lit(1)).alias("handouts"), *[F.count_if(c).alias(f"conv_{d}") for d, c in converted.items()]
    )
    return counts.select(
        "week_start",
        "campaign_name",
        "handouts",
        *[f"conv_{d}" for d in horizons],
        *[percent_or_null(f"conv_{d}", "handouts").alias(f"rate_{d}") for d in horizons],
    )


def sales_owner_conversion(handouts: DataFrame, won_orders: DataFrame, horizon_days: int = 21) -> DataFrame:
    """Per sales login of the hand-out sheet: hand-outs and those converting within the horizon.

    The conversion rule is the cohort report's: an order of the identical
    phone and campaign at or after the hand-out and less than
    ``horizon_days`` later.  A NULL login is its own group.
    """
    rows = next_order_after_handout(handouts, won_orders, carry=["sale_login"])
    converted = F.col("next_order").isNotNull() & (
        F.col("next_order") < F.col("ngay_chia") + F.make_interval(days=F.lit(horizon_days))
    )
    counts = rows.groupBy("sale_login").agg(
        F.count(F.lit(1)).alias("handouts"),
        F.count_distinct("campaign_name").alias("campaigns"),
        F.count_if(converted).alias("converted"),
    )
    return counts.select(
        "sale_login", "handouts", "campaigns", "converted",
        percent_or_null("converted", "handouts").alias("rate"),
    )


def campaign_last_touch(won_orders: DataFrame, handouts: DataFrame) -> DataFrame:
    """Per credited campaign and the campaign that last handed out the phone: orders, revenue and mean days between.

    The last touch is the phone's latest hand-out at or before the order, the
    greatest name on equal times.  Orders without a phone, a date or an earlier
    hand-out count with a NULL ``last_campaign``.  Hand-outs and orders share
    one time line per phone, latest first, so no rows are paired.
    """
    def age(time: str) -> Column:  # microseconds before 1970: the later, the smaller
        return F.timestamp_diff("MICROSECOND", F.col(time), F.lit("1970-01-01").cast("timestamp_ntz"))

    orders = won_orders.select(
        "phone", age("current_order_date").alias("_age"), F.lit(0).alias("_kind"), "campaign", "price",
        F.lit(None).cast("struct<age:bigint,name:string>").alias("_touch"),
    )
    touches = (
        handouts.where((F.col("phone") != "") & F.col("ngay_chia").isNotNull() & F.col("campaign_name").isNotNull())
        .groupBy("phone", age("ngay_chia").alias("_age"))
        .agg(F.max("campaign_name").alias("_name"))
        .select("phone", "_age", F.lit(1).alias("_kind"), F.struct(F.col("_age").alias("age"), F.col("_name").alias("name")).alias("_touch"))
    )
    keyed = F.coalesce((F.col("phone") != "") & F.col("_age").isNotNull(), F.lit(False))
    timeline = suffix_min_within(
        orders.where(keyed).unionByName(touches, allowMissingColumns=True),
        ["phone"], [F.col("_age").asc(), F.col("_kind").asc()], "_touch", "_last",
    ).where(F.col("_kind") == 0)
    rows = timeline.unionByName(orders.where(~keyed), allowMissingColumns=True)
    return rows.groupBy("campaign", F.col("_last.name").alias("last_campaign")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("price", F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias("revenue"),
        F.avg((F.col("_last.age") - F.col("_age")) / F.lit(86_400_000_000.0)).alias("mean_days"),
    )
