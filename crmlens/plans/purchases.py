"""Purchase profiles: eligible orders, product-group ranks, latest purchase.

An order is eligible when it was paid (price > 0) for a package whose product
category is active and whose name does not contain the lower-case substring
``uni`` (a case-sensitive LIKE; packages named ``Uni ...`` stay eligible).

``lan_mua`` is the alphabetical position (dense rank, code-point order, NULL
last) of the latest order's product group among all product groups the phone
bought.  It is not a purchase count: buying A then B gives 2, B then A gives 1.

Scale notes.  The package catalogue is a fixed-size dimension, which Spark
broadcasts by its size.  Per-phone choices use hash aggregates with map-side
combining, so the placeholder phone shared by many orders does not skew them.
The set of product groups a phone bought is bounded by the catalogue's
distinct groups, which is what makes ``collect_set`` safe here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.functions.dates import month_of
from crmlens.functions.numbers import percent_or_null
from crmlens.functions.rules import DEFAULT_PRODUCT_ALIASES, buyer_type, product_key
from crmlens.functions.text import strip_unicode_space
from crmlens.operators.relational import rank_within, restrict_to_keys

# Package names containing this text (case-sensitive) are excluded.
EXCLUDED_PACKAGE_TEXT = "uni"
ACTIVE_CATEGORY = 1


def _eligible(excluded: str):
    return (
        (F.col("category_status") == ACTIVE_CATEGORY)
        & F.col("name").isNotNull()
        & ~F.col("name").contains(excluded)
    )


def package_eligibility(packages: DataFrame, excluded: str = EXCLUDED_PACKAGE_TEXT) -> DataFrame:
    """Per package: id, name, eligible (active category and name without ``excluded``)."""
    return packages.select("id", "name", F.coalesce(_eligible(excluded), F.lit(False)).alias("eligible"))


def eligible_packages(packages: DataFrame, excluded: str = EXCLUDED_PACKAGE_TEXT) -> DataFrame:
    """Eligible packages with their product category."""
    return packages.where(_eligible(excluded)).select(
        F.col("id").alias("package_id"),
        F.col("name").alias("pack"),
        "product",
        "product_group",
        "product_name_sms",
    )


def eligible_orders(purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Paid orders of eligible packages, with package name and product category."""
    return purchases.where(F.col("price") > 0).join(eligible_packages(packages), "package_id")


def eligible_purchases(purchases: DataFrame, packages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Eligible orders enriched as the purchase profile reads them.

    The join to campaigns by exact name adds no column but keeps its effect:
    a campaign name listed twice repeats the order.
    """
    names = campaigns.select(F.col("campaign_name").alias("_cname")).where("_cname IS NOT NULL")
    orders = eligible_orders(purchases, packages)
    joined = orders.join(names, orders["campaign_name"] == names["_cname"], "left")
    return joined.select(
        "id",
        "phone",
        month_of("order_date").alias("m"),
        F.col("order_date").alias("ngay_ban"),
        "campaign_name",
        "pack",
        "customer_name",
        "price",
        "product",
        "product_group",
        "product_name_sms",
        "crm_contact_id",
        "crm_children_id",
    )


def phone_orders(purchases: DataFrame, packages: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Eligible orders of phones that are neither NULL nor '' (optionally only ``keys``)."""
    orders = eligible_orders(purchases, packages).where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    if keys is not None:
        orders = restrict_to_keys(orders, keys, "phone")
    return orders


def _group_rank(groups, group):
    """Dense rank of ``group`` in the distinct non-null ``groups``; NULL ranks last."""
    below = F.size(F.filter(groups, lambda g: g <= group))
    return F.when(group.isNull(), F.size(groups) + 1).otherwise(below).cast("bigint")


def latest_purchase(purchases: DataFrame, packages: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per phone: lan_mua and product_group of its latest eligible order.

    Latest: greatest order_date, an undated order counting as the latest,
    ties to the highest id.  One hash aggregate computes both the latest
    order and the phone's set of groups.
    """
    orders = phone_orders(purchases, packages, keys)
    latest_key = F.struct(
        F.col("order_date").isNull().alias("undated"),
        F.col("order_date").alias("order_date"),
        F.col("id").alias("id"),
        F.col("product_group").alias("product_group"),
    )
    per_phone = orders.groupBy("phone").agg(
        F.max(latest_key).alias("_latest"), F.collect_set("product_group").alias("_groups")
    )
    group = F.col("_latest.product_group")
    return per_phone.select("phone", _group_rank(F.col("_groups"), group).alias("lan_mua"), group.alias("product_group"))


def purchase_ranks(purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Each eligible order with lan_mua (group rank) and rnk (recency rank) in its phone."""
    orders = phone_orders(purchases, packages).select("id", "phone", "product_group", "order_date")
    groups = orders.groupBy("phone").agg(F.collect_set("product_group").alias("_groups"))
    # Distinct (phone, group) rows: each phone has at most as many as the catalogue has groups.
    group_ranks = (
        orders.select("phone", "product_group")
        .distinct()
        .join(groups, "phone")
        .select(
            F.col("phone").alias("_phone"),
            F.col("product_group").alias("_group"),
            _group_rank(F.col("_groups"), F.col("product_group")).alias("lan_mua"),
        )
    )
    ranked = rank_within(
        orders,
        ["phone"],
        [F.col("order_date").desc_nulls_first(), F.col("id").desc()],
        "rnk",
    )
    cond = (ranked["phone"] == group_ranks["_phone"]) & ranked["product_group"].eqNullSafe(group_ranks["_group"])
    return ranked.join(group_ranks, cond).select("id", "phone", "product_group", "order_date", "lan_mua", "rnk")


def purchase_group_count(purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Per phone: distinct non-null product groups, eligible orders, and orders without group."""
    orders = phone_orders(purchases, packages)
    return orders.groupBy("phone").agg(
        F.count_distinct("product_group").alias("groups"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("product_group").isNull()).alias("null_group_orders"),
    )


def buyer_segments(
    purchases: DataFrame,
    packages: DataFrame,
    aliases=DEFAULT_PRODUCT_ALIASES,
) -> DataFrame:
    """Per buying phone: buyer type, trimmed product (single-group buyers) and product key."""
    latest = latest_purchase(purchases, packages)
    btype = buyer_type(F.col("lan_mua"))
    product = F.when(btype == "isbuy", strip_unicode_space(F.col("product_group")))
    return latest.select("phone", btype.alias("buyer_type"), product.alias("product")).select(
        "phone", "buyer_type", "product", product_key(F.col("product"), aliases).alias("product_key")
    )


def cross_sell_paths(purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Per product group and the group that customers bought next: phones, their share and the mean days between.

    A phone's path lists its product groups by their first orders; buying a
    group again changes nothing.  ``next_group`` is NULL where the path ends.
    Orders are reduced to one row per phone and group before anything is
    sorted, so a phone's window holds no more rows than there are groups.
    """
    orders = eligible_orders(purchases, packages).where(
        F.col("order_date").isNotNull() & (F.col("phone") != "") & F.col("product_group").isNotNull()
    )
    firsts = orders.groupBy("phone", F.col("product_group").alias("from_group")).agg(F.min("order_date").alias("_first"))
    path = Window.partitionBy("phone").orderBy("_first", "from_group")
    steps = firsts.select(
        "from_group",
        F.lead("from_group").over(path).alias("next_group"),
        (F.timestamp_diff("MICROSECOND", F.col("_first"), F.lead("_first").over(path)) / F.lit(86_400_000_000.0)).alias("_days"),
    )
    pairs = steps.groupBy("from_group", "next_group").agg(F.count(F.lit(1)).alias("phones"), F.avg("_days").alias("mean_days"))
    having = F.sum("phones").over(Window.partitionBy("from_group"))
    return pairs.select(
        "from_group", "next_group", "phones", percent_or_null(F.col("phones"), having).alias("share"), "mean_days"
    )


__all__ = [
    "cross_sell_paths",
    "buyer_segments",
    "eligible_orders",
    "eligible_packages",
    "eligible_purchases",
    "latest_purchase",
    "package_eligibility",
    "phone_orders",
    "purchase_group_count",
    "purchase_ranks",
]
