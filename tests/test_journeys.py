"""Campaign shares against a plain walk through the journeys and a chain solved anew without each campaign."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from crmlens.plans.journeys import campaign_order_shares
from crmlens.sources.tables import read_table


def plain(handouts, orders):
    touches, closes = defaultdict(set), defaultdict(set)
    for phone, time, campaign in handouts:
        if phone and time and campaign is not None:
            touches[phone].add((time, campaign))
    for phone, time in orders:
        if phone and time:
            closes[phone].add(time)
    journeys = []
    for phone, own in touches.items():
        left = sorted(own)
        for order in sorted(closes[phone]):
            done = [c for t, c in left if t <= order]
            left = [(t, c) for t, c in left if t > order]
            journeys += [(done, "won")] if done else []
        journeys += [([c for _, c in left], "lost")] if left else []
    steps = Counter(step for path, end in journeys for step in zip(["start", *path], [*path, end]))
    leaving, states = Counter(), sorted({a for a, _ in steps}, key=str)
    for (a, _), n in steps.items():
        leaving[a] += n

    def winning(removed=None):
        left, right = np.eye(len(states)), np.zeros(len(states))
        for (a, b), n in steps.items():
            if a != removed and b == "won":
                right[states.index(a)] += n / leaving[a]
            elif a != removed and b != "lost":
                left[states.index(a), states.index(b)] -= n / leaving[a]
        return np.linalg.solve(left, right)[states.index("start")]

    whole, campaigns = winning(), {c for path, _ in journeys for c in path}
    effects = {c: 1 - winning(c) / whole if whole else 0.0 for c in campaigns}
    won = sum(end == "won" for _, end in journeys)
    for c, effect in effects.items():
        held = [end for path, end in journeys if c in path]
        yield c, len(held), held.count("won"), effect, effect / sum(effects.values()) * won if whole else 0.0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_shares_equal_the_plain_version(spark, request, folder):
    path = request.getfixturevalue(folder)
    handouts, orders = read_table(spark, path, "handouts"), read_table(spark, path, "won_orders")
    want = sorted(plain(handouts.select("phone", "ngay_chia", "campaign_name").collect(), orders.select("phone", "current_order_date").collect()))
    found = sorted(map(tuple, campaign_order_shares(handouts.unionByName(handouts), orders).collect()))
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert np.allclose([r[3:] for r in found], [r[3:] for r in want], atol=1e-8)
    assert np.isclose(sum(r[4] for r in found), round(sum(r[4] for r in found)))
    assert {r[3] for r in map(tuple, campaign_order_shares(handouts, orders.limit(0)).collect())} == {0.0}


def test_a_small_case_by_hand(spark):
    """Made-up phones: A alone is won once; A then B is won once; B alone is lost once."""
    given = [("1", "2025-01-01", "A"), ("2", "2025-01-01", "A"), ("2", "2025-01-02", "B"), ("3", "2025-01-01", "B")]
    handouts = spark.createDataFrame(given, "phone string, t string, campaign_name string").selectExpr("phone", "cast(t AS timestamp_ntz) AS ngay_chia", "campaign_name")
    orders = spark.createDataFrame([("1", "2025-01-03"), ("2", "2025-01-02")], "phone string, t string").selectExpr("phone", "cast(t AS timestamp_ntz) AS current_order_date")
    # start -> A 2/3, B 1/3; A -> won 1/2, B 1/2; B -> won 1/2, lost 1/2: P = 2/3; without A 1/6, without B 1/3
    found = {r.campaign_name: r for r in campaign_order_shares(handouts, orders).collect()}
    assert np.allclose([found["A"].removal_effect, found["B"].removal_effect], [3 / 4, 1 / 2])
    assert np.allclose([found["A"].orders, found["B"].orders], [1.2, 0.8])
