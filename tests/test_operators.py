"""Skew-safe operators against plain windows and brute force, on rows built here."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from crmlens.operators.relational import _range_tagged, latest_per_key, rank_within, suffix_min_within
from crmlens.plans.identity import contact_identity_groups


def skewed(spark, n_hot=6000, seed=7):
    rng = random.Random(seed)
    rows = [("HOT", rng.randint(0, 500), i) for i in range(n_hot)]
    rows += [(f"k{rng.randint(0, 50)}", rng.randint(0, 500), n_hot + i) for i in range(1500)]
    rows += [(None, rng.randint(0, 500), 2 * n_hot + i) for i in range(300)]
    return spark.createDataFrame(rows, "k string, t bigint, id bigint")


def test_hot_key_spans_partitions(spark):
    tagged = _range_tagged(skewed(spark), ["k"], [F.col("t"), F.col("id")], 16)
    parts = tagged.where("k = 'HOT'").select("_part").distinct().count()
    assert parts > 1


def test_rank_within_equals_row_number(spark):
    df = skewed(spark)
    order = [F.col("t").desc(), F.col("id").asc()]
    got = rank_within(df, ["k"], order, "rn", num_partitions=16)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    glob = rank_within(df, [], [F.col("id")], "g", num_partitions=16).select("id", "g")
    plain = df.select("id", F.row_number().over(Window.orderBy("id")).alias("g"))
    assert glob.exceptAll(plain).count() == 0 and glob.count() == plain.count()


def test_suffix_min_equals_brute_force(spark):
    df = skewed(spark).withColumn("v", F.when(F.col("id") % 3 == 0, F.col("t")))
    order = [F.col("t"), F.col("id")]
    got = {r.id: r.m for r in suffix_min_within(df, ["k"], order, "v", "m", num_partitions=16).collect()}
    rows = df.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, []).append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r.t, r.id))
        best = None
        for r in reversed(key_rows):
            if r.v is not None:
                best = r.v if best is None else min(best, r.v)
            assert got[r.id] == best


def test_latest_per_key_prefers_order_then_payload(spark):
    df = spark.createDataFrame(
        [("a", None, 1, "x"), ("a", 5, 2, "y"), ("b", 1, 3, "z"), ("b", 1, 4, "w")],
        "k string, t bigint, id bigint, p string",
    )
    got = {r.k: r.p for r in latest_per_key(df, ["k"], [F.col("t").isNull(), F.col("t"), F.col("id")], ["p"]).collect()}
    assert got == {"a": "x", "b": "w"}


def test_identity_groups_equal_union_find(spark):
    # Made-up phone fields: families sharing numbers, a chain, and a
    # placeholder number held by more than 100 members (which links nothing).
    rows, rid = [], 0

    def add(entity, element, value):
        nonlocal rid
        rid += 1
        rows.append((rid, entity, element, "PHONE", value))

    add("CONTACT", 1, "a"); add("LEAD", 1, "a"); add("LEAD", 1, "b"); add("CONTACT", 7, "b")
    add("CONTACT", 2, "c"); add("LEAD", 3, "c"); add("LEAD", 3, "d"); add("CONTACT", 4, "d"); add("CONTACT", 4, "e")
    add("CONTACT", 5, ""); add("CONTACT", 6, None); add("COMPANY", 8, "a"); add("CONTACT", 9, "solo")
    for i in range(101):
        add("CONTACT", 1000 + i, "0900000000")
    add("CONTACT", 2, "0900000000")
    df = spark.createDataFrame(rows, "id bigint, entity_id string, element_id bigint, type_id string, value string")
    got = {(r.entity_id, r.element_id): (r.group_entity, r.group_element, r.group_size)
           for r in contact_identity_groups(df).collect()}

    members = {(e, el) for _, e, el, _, v in rows if e in ("CONTACT", "LEAD") and v}
    holders = {}
    for _, e, el, _, v in rows:
        if (e, el) in members and v:
            holders.setdefault(v, set()).add((e, el))
    parent = {m: m for m in members}

    def find(m):
        while parent[m] != m:
            m = parent[m]
        return m

    for v, ms in holders.items():
        if 2 <= len(ms) <= 100:
            ms = sorted(ms)
            for m in ms[1:]:
                parent[find(m)] = find(ms[0])
    groups = {}
    for m in members:
        groups.setdefault(find(m), []).append(m)
    want = {}
    for ms in groups.values():
        rep = min(ms, key=lambda m: (m[1], m[0]))
        for m in ms:
            want[m] = (rep[0], rep[1], len(ms))
    assert got == want
    assert got[("CONTACT", 7)] == ("CONTACT", 1, 3)
