"""The made-up staging table of tests/fixtures.py against hand-worked results."""

import datetime as dt
from decimal import Decimal

import pytest

from salestar.config import ProfileSettings
from salestar.operators import customers, fact, orders
from tests.fixtures import golden_staging

D = Decimal


@pytest.fixture(scope="module")
def staging(spark):
    return golden_staging(spark)


@pytest.fixture(scope="module")
def sales(staging):
    return {r["line_id"]: r for r in fact.sales_fact(staging).collect()}


# line_id: movement, quantity, line_value, net_units, net_revenue, gross_revenue, return_value,
# discount, surcharge, cogs, gross_profit, gross_margin_pct
EXPECTED_FACT = {
    1: ("sale", 2, 160, 2, 160, 200, 0, 40, 0, 100, 60, "37.500"),
    2: ("sale", 1, 30, 1, 30, 30, 0, 0, 0, 0, 30, "100.000"),
    3: ("sale", 1, 110, 1, 110, 100, 0, 0, 10, 50, 60, "54.545"),
    6: ("sale", 1, 100, 1, 100, 100, 0, 0, 0, 0, 100, "100.000"),
    7: ("sale", 1, 90, 1, 90, 100, 0, 10, 0, 50, 40, "44.444"),
    11: ("return", 1, 80, -1, -80, -100, 80, -20, 0, -50, -30, "37.500"),
    13: ("return", 1, 110, -1, -110, -100, 110, 0, -10, -50, -60, "54.545"),
    16: ("review", 2, 160, None, None, None, None, None, None, None, None, None),
    17: ("sale", 1, 0, 1, 0, 100, 0, 100, 0, 50, -50, None),
}
FACT_COLS = ("movement", "quantity", "line_value", "net_units", "net_revenue", "gross_revenue",
             "return_value", "discount", "surcharge", "cogs", "gross_profit", "gross_margin_pct")


@pytest.mark.parametrize("line_id", sorted(EXPECTED_FACT))
def test_fact_measures(sales, line_id):
    row = sales[line_id]
    for col, want in zip(FACT_COLS, EXPECTED_FACT[line_id]):
        got = row[col]
        if want is None or isinstance(want, str) and col == "movement":
            assert got == want, (col, got, want)
        elif isinstance(want, str):
            assert got == D(want), (col, got, want)
        else:
            assert got == want, (col, got, want)


def test_fact_keeps_every_line_and_flags(sales):
    assert len(sales) == 19
    assert sales[15]["customer_id"] == "unknown" and not sales[15]["has_customer"]
    assert sales[3]["customer_id"] == "1" and sales[1]["customer_id"] == "1"
    assert sales[16]["store_label"] is None
    assert sales[17]["order_date"] is None
    assert sales[2]["list_price"] == D(30) and not sales[2]["has_list_price"]
    assert sales[2]["unit_cost"] == D(0) and not sales[2]["has_cost"]
    assert sales[16]["discounted_revenue"] == 0 and sales[16]["undiscounted_revenue"] == 0


@pytest.fixture(scope="module")
def parts(staging):
    days = orders.order_days(fact.sales_fact(staging))
    return customers.ProfileParts(days, ProfileSettings(anchor_year=2024))


def test_order_gaps(parts):
    got = {
        (r["customer_id"], r["order_seq"]): (r["order_id"], r["prev_order_id"], r["gap_days"])
        for r in parts.gaps.collect()
    }
    assert got == {
        ("1", 1): ("O01", None, None),
        ("1", 2): ("O02", "O01", 30),
        ("1", 3): ("O03", "O02", 0),
        ("2", 1): ("O04", None, None),
        ("2", 2): ("O04", None, None),
        ("2", 3): ("O05", "O04", 335),
        ("3", 1): ("O06", None, None),
        ("3", 2): ("O07", "O06", 731),
        ("4", 1): ("O08", None, None),
        ("5", 1): ("O10", None, None),
        ("8", 1): ("O14", None, None),
        ("8", 2): ("O15", "O14", None),
        ("9", 1): ("O01", None, None),
    }


EXPECTED_PROFILE = {
    # customer: total_net, total_return, y0, y1, y2, orders, segment, refunded
    "1": (400, 0, 400, 0, 0, 3, "new", False),
    "2": (290, 0, 90, 200, 0, 2, "recurring", False),
    "3": (200, 0, 100, 0, 100, 2, "reactivated", False),
    "4": (0, 80, -80, 80, 0, 2, "lost", True),
    "5": (0, 110, 0, 0, 0, 1, "refunded", True),
    "6": (-100, 100, -100, 0, 0, 1, "review", False),
    "7": (None, None, None, 0, 0, 1, "review", False),
    "8": (100, 0, 100, 0, 0, 2, "new", False),
    "9": (100, 0, 100, 0, 0, 1, "new", False),
    "unknown": (10, 0, 10, 0, 0, 1, "new", False),
}
# customer: first_date, avg_gap, retained from (shortest true horizon), discounted, undiscounted, share, flag
EXPECTED_DETAIL = {
    "1": ("2024-01-01", "15.00", 30, 1, 2, 33, False),
    "2": ("2023-03-01", "335.00", 60, 1, 1, 50, True),
    "3": ("2022-06-01", "731.00", None, 0, 2, 0, False),
    "4": ("2023-12-20", None, None, 2, 0, 100, True),
    "5": ("2024-05-01", None, None, 0, 1, 0, False),
    "6": ("2024-07-01", None, None, 0, 1, 0, False),
    "7": ("2024-09-01", None, None, 0, 1, 0, False),
    "8": (None, None, None, 1, 1, 50, True),
    "9": ("2024-01-01", None, None, None, None, None, None),
    "unknown": (None, None, None, 0, 1, 0, False),
}


@pytest.fixture(scope="module")
def profile(parts):
    return {r["customer_id"]: r for r in parts.profile().collect()}


def test_profile_totals_and_segments(profile):
    assert set(profile) == set(EXPECTED_PROFILE)
    cols = ("total_net_revenue", "total_return_value", "revenue_y0", "revenue_y1", "revenue_y2",
            "order_count", "segment", "is_refunded")
    for cid, want in EXPECTED_PROFILE.items():
        got = tuple(profile[cid][c] for c in cols)
        assert got == want, (cid, got, want)


def test_profile_dates_gaps_retention_discounts(profile):
    horizons = (30, 60, 90, 120, 150, 180, 365)
    for cid, (first, gap, retained_from, disc, undisc, share, flag) in EXPECTED_DETAIL.items():
        row = profile[cid]
        assert row["first_date"] == (dt.date.fromisoformat(first) if first else None), cid
        assert row["avg_gap_days"] == (D(gap) if gap else None), cid
        for n in horizons:
            assert row[f"retained_{n}"] == (retained_from is not None and n >= retained_from), (cid, n)
        got = (row["discounted_orders"], row["undiscounted_orders"], row["discount_share_pct"],
               row["is_discount_customer"])
        assert got == (disc, undisc, share, flag), (cid, got)
    assert profile["1"]["first_store_label"] == "North - SP"
    assert profile["1"]["last_store_label"] == "South - RJ"
    assert profile["7"]["first_store_label"] is None
