"""Laws that hold for any staging table, checked on random made-up lines."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salestar.config import ProfileSettings
from salestar.operators import customers, fact, orders
from tests.fixtures import staging_from

money = st.one_of(st.none(), st.sampled_from([Decimal(0), Decimal("9.99"), Decimal("50"), Decimal("120.5")]))
units = st.sampled_from([(1, 0), (2, 0), (0, -1), (0, -2), (0, 0), (1, None), (None, 0), (1, -1)])
day = st.one_of(st.none(), st.dates(dt.date(2021, 12, 1), dt.date(2024, 12, 31)).map(lambda d: d.isoformat() + " 10:00:00"))
line = st.tuples(
    st.sampled_from(["O1", "O2", "O3", "O4", None]),
    day,
    st.sampled_from(["1", "1.0", "2", "3.0", "999999", None]),
    st.sampled_from(["North", "South", None]),
    st.sampled_from(["K1", "K2", None]),
    money, money, money, units,
)


def build(spark, lines, partitions):
    rows = [
        (i + 1, o, t, c, s, "SP", k, "C", fp, p, cost, u[0], u[1])
        for i, (o, t, c, s, k, fp, p, cost, u) in enumerate(lines)
    ]
    return staging_from(spark, rows).repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=30))
def test_fact_and_profile_laws(spark, lines):
    staging = build(spark, lines, 3)
    facts = fact.sales_fact(staging).cache()
    rows = facts.collect()
    assert len(rows) == len(lines) and len({r["line_id"] for r in rows}) == len(lines)
    for r in rows:
        if r["net_revenue"] is not None:
            assert r["net_revenue"] == r["gross_revenue"] - r["discount"] + r["surcharge"]
            assert r["discounted_revenue"] + r["undiscounted_revenue"] == r["net_revenue"]
        if r["movement"] == "review":
            assert r["net_revenue"] is None and r["cogs"] is None and r["net_units"] is None
    parts = customers.ProfileParts(orders.order_days(facts), ProfileSettings())
    profile = parts.profile().collect()
    ids = {r["customer_id"] for r in rows}
    assert {p["customer_id"] for p in profile} == ids
    horizons = (30, 60, 90, 120, 150, 180, 365)
    for p in profile:
        flags = [p["retained_" + str(n)] for n in horizons]
        assert flags == sorted(flags)
        assert sum(p[k] for k in ("is_new", "is_recurring", "is_reactivated", "is_lost")) <= 1
    net = [r["net_revenue"] for r in rows if r["net_revenue"] is not None]
    totals = [p["total_net_revenue"] for p in profile if p["total_net_revenue"] is not None]
    assert sum(net) == sum(totals)
    seqs = defaultdict(list)
    for g in parts.gaps.collect():
        seqs[g["customer_id"]].append(g["order_seq"])
    for values in seqs.values():
        assert sorted(values) == list(range(1, len(values) + 1))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=25))
def test_profile_does_not_depend_on_partitioning(spark, lines):
    def profile(parts):
        staging = build(spark, lines, parts)
        days = orders.order_days(fact.sales_fact(staging))
        return sorted(map(tuple, customers.ProfileParts(days).profile().collect()), key=repr)

    assert profile(1) == profile(4)
