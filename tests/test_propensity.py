"""Purchase scores: how well they tell buyers apart, and that nothing later than the score time changes them."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crmlens.plans import propensity
from crmlens.sources.tables import read_table
from tests.compare import duck

TABLES = ("phone_list", "handouts", "won_orders", "app_sessions")
LATER = {"handouts": "ngay_chia", "won_orders": "current_order_date", "app_sessions": "start_time"}


def scores(tables):
    rows = propensity.purchase_propensity(*tables).collect()
    assert len({r.phone for r in rows}) == len(rows)
    return {r.phone: r.score for r in rows}


def test_buyers_score_higher(spark, large):
    found = scores([read_table(spark, large, name) for name in TABLES])
    bought = duck(large).sql("""
        WITH h AS (SELECT phone, min(ngay_chia) AS t FROM handouts WHERE phone <> '' AND ngay_chia >= '2025-10-01' AND ngay_chia < TIMESTAMP '2025-10-01' + INTERVAL 60 DAY GROUP BY phone)
        SELECT h.phone, coalesce(bool_or(current_order_date >= t AND current_order_date < t + INTERVAL 21 DAY), false) AS bought
        FROM h LEFT JOIN won_orders w ON w.phone = h.phone GROUP BY h.phone
    """).df()
    ranks, buyers = bought.phone.map(found).rank(), bought.bought.sum()
    assert buyers >= 100
    assert (ranks[bought.bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(bought) - buyers)) >= 0.8


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_later_rows_change_no_score(spark, request, folder):
    tables = {name: read_table(spark, request.getfixturevalue(folder), name) for name in TABLES}
    whole = scores(tables.values())
    listed = {r.phone for r in tables["phone_list"].collect() if r.phone}
    assert listed <= whole.keys() and all(0 <= score <= 1 for score in whole.values())
    for name, time in LATER.items():
        tables[name] = tables[name].where(F.col(time) < F.lit("2025-10-01").cast("timestamp_ntz"))
    assert pd.Series(scores(tables.values())).to_dict() == {phone: whole[phone] for phone in listed}


def test_empty_tables(spark, tiny):
    tables = [read_table(spark, tiny, name) for name in TABLES]
    assert set(scores([tables[0], *[t.limit(0) for t in tables[1:]]]).values()) == {0.5}
    assert scores([t.limit(0) for t in tables]) == {}
