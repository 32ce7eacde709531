"""Property tests: random small inputs against a plain Python model of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crmlens.plans import purchases, report

PACKAGES = [
    # id, name, product_group, category_status; made-up catalogue rows
    (1, "Babi box", "Babi", 1),
    (2, "Tutor plan", "Tutor", 1),
    (3, "uni pack", "Edu", 1),
    (4, "Uni pack", "Edu", 1),
    (5, "Old plan", "Other", 0),
    (6, "No group", None, 1),
    (7, None, "Babi", 1),
]
PHONES = ["0911", "0922", "", None]
DAYS = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2)]

order = st.tuples(
    st.sampled_from(PHONES),
    st.sampled_from(DAYS),
    st.sampled_from([-5, 0, 10, None]),
    st.sampled_from([p[0] for p in PACKAGES] + [99]),
)


def model_latest_purchase(orders):
    pk = {p[0]: p for p in PACKAGES}
    eligible = []
    for i, (phone, day, price, pid) in enumerate(orders, start=1):
        p = pk.get(pid)
        if price is None or price <= 0 or p is None or p[3] != 1 or p[1] is None or "uni" in p[1]:
            continue
        if phone is None or phone == "":
            continue
        eligible.append((phone, day, i, p[2]))
    out = {}
    for phone in {e[0] for e in eligible}:
        rows = [e for e in eligible if e[0] == phone]
        latest = max(rows, key=lambda e: (e[1] is None, e[1] or dt.datetime.min, e[2]))
        groups = sorted({e[3] for e in rows if e[3] is not None})
        g = latest[3]
        rank = len(groups) + 1 if g is None else groups.index(g) + 1
        out[phone] = (rank, g)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, max_size=14))
def test_latest_purchase_matches_model(spark, orders):
    pk = spark.createDataFrame(
        [(i, n, 0, "p", g, "s", s) for i, n, g, s in PACKAGES],
        "id bigint, name string, type bigint, product string, product_group string, product_name_sms string, "
        "category_status bigint",
    )
    po = spark.createDataFrame(
        [(i, ph, d, pr, pid, None) for i, (ph, d, pr, pid) in enumerate(orders, start=1)],
        "id bigint, phone string, order_date timestamp_ntz, price bigint, package_id bigint, campaign_name string",
    )
    got = {r.phone: (r.lan_mua, r.product_group) for r in purchases.latest_purchase(po, pk).collect()}
    assert got == model_latest_purchase(orders)


CAMPAIGNS = ["a_nobuy", "b_isbuy", None]
STAMPS = [None, dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 7, 23), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 20)]
row = st.tuples(st.sampled_from(CAMPAIGNS), st.sampled_from(STAMPS))


def monday(t):
    d = t.date()
    return d - dt.timedelta(days=d.weekday())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=10), st.lists(row, max_size=10))
def test_weekly_and_campaign_conversion_match_model(spark, hand, won):
    h = spark.createDataFrame([("p", t, c) for c, t in hand], "phone string, ngay_chia timestamp_ntz, campaign_name string")
    o = spark.createDataFrame([("p", t, c) for c, t in won], "phone string, current_order_date timestamp_ntz, campaign string")
    l5 = [(c, monday(t)) for c, t in hand if t is not None]
    l8 = [(c, monday(t)) for c, t in won if t is not None]
    weeks = sorted({w for _, w in l5})
    want_weekly = {
        w: (sum(1 for _, x in l5 if x == w), sum(1 for _, x in l8 if x == w)) for w in weeks
    }
    got_weekly = {r.week_start: (r.l5, r.l8) for r in report.weekly_conversion(h, o).collect()}
    assert got_weekly == want_weekly
    camps = {c for c, _ in l5}
    want_camp = {}
    for c in camps:
        n5 = sum(1 for x, _ in l5 if c is not None and x == c)
        n8 = sum(1 for x, _ in l8 if c is not None and x == c)
        want_camp[c] = (n5, n8, n8 / n5 * 100 if n5 else 0.0)
    got_camp = {r.campaign_name: (r.l5, r.l8, r.tlc) for r in report.campaign_conversion(h, o).collect()}
    assert got_camp == want_camp
