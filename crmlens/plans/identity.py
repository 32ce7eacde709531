"""Identity groups: contacts and leads of one family, linked by shared phones.

Members are (entity, id) pairs of contacts and leads.  Two members are linked
when they hold an identical phone value; values held by too many members
(placeholders such as ``0900000000``) link nothing.  Groups are the connected
components of these links.

Every phone value links its members to the smallest of them, and
:func:`crmlens.operators.components.connected_components` joins these stars in
a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.operators.components import connected_components

MEMBER_ENTITIES = ("CONTACT", "LEAD")
MAX_MEMBERS_PER_VALUE = 100


def member_phones(contact_phones: DataFrame) -> DataFrame:
    """Distinct (entity_id, element_id, value) of contact and lead phones."""
    return (
        contact_phones.where(
            F.col("entity_id").isin(*MEMBER_ENTITIES)
            & (F.col("type_id") == "PHONE")
            & F.col("value").isNotNull()
            & (F.col("value") != "")
        )
        .select("entity_id", "element_id", "value")
        .distinct()
    )


def contact_identity_groups(
    contact_phones: DataFrame,
    max_members_per_value: int = MAX_MEMBERS_PER_VALUE,
) -> DataFrame:
    """Per member: its group's representative (smallest element_id, then entity) and size."""
    held = member_phones(contact_phones)
    keys = ["entity_id", "element_id"]
    member = F.struct("element_id", "entity_id")
    values = held.groupBy("value").agg(F.count(F.lit(1)).alias("_members"), F.min(member).alias("first"))
    hubs = values.where(F.col("_members").between(2, max_members_per_value)).select("value", "first")
    groups = connected_components(held.join(hubs, "value").select(member.alias("member"), "first"), "member", "first")
    members = held.select(member.alias("node")).distinct().join(groups, "node", "left")
    labels = members.select("node.*", F.coalesce("component", "node").alias("label"))
    group_sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(group_sizes, "label").select(
        *keys,
        F.col("label.entity_id").alias("group_entity"),
        F.col("label.element_id").alias("group_element"),
        "group_size",
    )
