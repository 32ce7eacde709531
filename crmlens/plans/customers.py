"""Customers by phone number, whatever way the number was typed.

The CRM, the order system and the sheets store phones as typed: with spaces or
dots, with the country code, or without the leading zero.  :func:`phone_number`
gives all spellings of one number one form.

Scale notes.  A placeholder number may sit on a large part of all contacts, leads
and orders.  Everything that is counted is first reduced to distinct pairs or to
partial sums, which Spark combines before the shuffle, so no number is a large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.functions.numbers import percent_or_null
from crmlens.plans.cohort import next_order_after_handout
from crmlens.plans.purchases import eligible_orders

COUNTRY_CODE = "84"
#: Digits of a number with its leading zero.
NUMBER_DIGITS = 10


def phone_number(c: Column | str) -> Column:
    """The ten digits of a phone text, from 0 on; NULL if it isn't a phone number.

    Only 0-9 count.  The country code stands for the zero, and a zero that a
    spreadsheet dropped is put back.
    """
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", "")
    whole = (
        F.when((F.length(digits) == NUMBER_DIGITS + 1) & digits.startswith(COUNTRY_CODE), F.concat(F.lit("0"), F.substr(digits, F.lit(3))))
        .when((F.length(digits) == NUMBER_DIGITS - 1) & ~digits.startswith("0"), F.concat(F.lit("0"), digits))
        .otherwise(digits)
    )
    return F.when((F.length(whole) == NUMBER_DIGITS) & whole.startswith("0"), whole)


def customer_profiles(contact_phones: DataFrame, deals: DataFrame, purchases: DataFrame, handouts: DataFrame) -> DataFrame:
    """One row per phone number: spellings, contacts, leads, deals, paid orders and hand-outs that have it.

    A contact or lead counts once, however often and in whatever spelling it has
    the number.  ``deals`` are those of the number's contacts.
    """
    def numbered(rows: DataFrame, column: str, *carry: str) -> DataFrame:
        found = rows.select(phone_number(column).alias("phone"), F.col(column).alias("typed"), *carry)
        return found.where("phone IS NOT NULL")

    fields = contact_phones.where((F.col("type_id") == "PHONE") & F.col("entity_id").isin("CONTACT", "LEAD"))
    fields = numbered(fields, "value", "entity_id", "element_id")
    orders = numbered(purchases, "phone", "price", "order_date")
    given = numbered(handouts, "phone")

    typed = fields.select("phone", "typed").unionByName(orders.select("phone", "typed")).unionByName(given)
    owners = fields.select("phone", "entity_id", "element_id").distinct()
    per_contact = deals.groupBy(F.col("contact_id").alias("element_id")).agg(F.count(F.lit(1)).alias("deals"))
    contacts = owners.where("entity_id = 'CONTACT'").join(per_contact, "element_id", "left")
    one = F.count(F.lit(1))
    parts = [
        typed.distinct().groupBy("phone").agg(one.alias("spellings")),
        contacts.groupBy("phone").agg(one.alias("contacts"), F.sum("deals").alias("deals")),
        owners.where("entity_id = 'LEAD'").groupBy("phone").agg(one.alias("leads")),
        orders.where("price > 0")
        .groupBy("phone")
        .agg(one.alias("orders"), F.sum("price").alias("revenue"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")),
        given.groupBy("phone").agg(one.alias("handouts")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return rows.groupBy("phone").agg(
        *map(total, ("spellings", "contacts", "leads", "deals", "orders")),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        total("handouts"),
    )


def buyer_since(purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Per phone: when it first bought, and when it first bought from a second product group.

    These two times decide its buyer type at any moment.  Orders without a time or a
    phone don't count; a null group is no group.
    """
    orders = eligible_orders(purchases, packages).where((F.col("phone") != "") & F.col("order_date").isNotNull())
    per_group = orders.groupBy("phone", "product_group").agg(F.min("order_date").alias("since"))
    groups = F.array_sort(F.collect_list(F.when(F.col("product_group").isNotNull(), F.col("since"))))
    return per_group.groupBy("phone").agg(F.min("since").alias("buyer_since"), F.get(groups, F.lit(1)).alias("second_group_since"))


def buyer_type_conversion(
    handouts: DataFrame, won_orders: DataFrame, purchases: DataFrame, packages: DataFrame, horizon_days: int = 21
) -> DataFrame:
    """Per campaign and what the phone had bought before the hand-out: hand-outs and how many converted.

    A hand-out converts with any won order of its phone at or after it and less
    than ``horizon_days`` later.  Orders at or after the hand-out never change its buyer type.
    """
    since = buyer_since(purchases, packages)
    typed = handouts.where("ngay_chia IS NOT NULL").join(since, "phone", "left").select(
        "phone",
        "ngay_chia",
        F.lit("").alias("campaign_name"),  # an order counts whatever its campaign
        F.col("campaign_name").alias("given_by"),
        F.when(F.col("second_group_since") < F.col("ngay_chia"), "isbuy_2sp")
        .when(F.col("buyer_since") < F.col("ngay_chia"), "isbuy")
        .otherwise("nobuy")
        .alias("buyer_type"),
    )
    orders = won_orders.select("phone", "current_order_date", F.lit("").alias("campaign"))
    rows = next_order_after_handout(typed, orders, carry=["given_by", "buyer_type"])
    converted = F.col("next_order") < F.col("ngay_chia") + F.make_interval(days=F.lit(horizon_days))
    counts = rows.groupBy(F.col("given_by").alias("campaign_name"), "buyer_type").agg(
        F.count(F.lit(1)).alias("handouts"), F.count_if(converted).alias("converted")
    )
    return counts.withColumn("rate", percent_or_null("converted", "handouts"))


PLACEHOLDER_PHONE = "0900000000"


def customer_value_cohorts(purchases: DataFrame, placeholder: str = PLACEHOLDER_PHONE) -> DataFrame:
    """What customers spend over the months after their first order, per month of that order.

    A customer is one phone as typed, but not the placeholder.  Orders are first
    summed up per phone and month, so a phone has as many rows as the calendar has months.
    """
    month = F.trunc("order_date", "month").alias("month")
    orders = purchases.where((F.col("price") > 0) & F.col("order_date").isNotNull() & ~F.col("phone").isin("", placeholder))
    monthly = orders.groupBy("phone", month).agg(F.sum("price").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("phone")).alias("first_month")
    counts = monthly.select(first, "month", "revenue").groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue")
    )
    # From here on there is one row per two months of the calendar.
    latest = F.max("month").over(Window.partitionBy())
    starts = counts.withColumn("latest", latest).where("month = first_month")
    months = F.explode(F.sequence("first_month", "latest", F.make_ym_interval(months=F.lit(1))))
    spine = starts.select("first_month", F.col("buyers").alias("customers"), months.alias("month"))
    filled = spine.join(counts, ["first_month", "month"], "left").select(
        "first_month",
        F.months_between("month", "first_month").cast("bigint").alias("months_after"),
        "customers",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    spent = F.sum("revenue").over(Window.partitionBy("first_month").orderBy("months_after")).cast("double")
    return filled.withColumn("value_per_customer", spent / F.col("customers"))
