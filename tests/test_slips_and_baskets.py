"""Return slips, baskets, repeated uploads and profile changes on small tables made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from salestar.operators import baskets, customers, fact, orders, reports, slips
from salestar.sources import reuploads
from tests.fixtures import GOLDEN_ROWS, golden_staging, staging_from


@pytest.fixture(scope="module")
def sales(spark):
    return fact.sales_fact(golden_staging(spark)).cache()


@pytest.fixture(scope="module")
def matched(spark, sales):
    day = lambda *d: dt.datetime(*d, 23, 30)
    rows = [
        (1, day(2024, 1, 11), 1, 11, 2), (2, day(2024, 1, 5), 1, None, 1), (3, day(2023, 12, 30), 3, 1, 1),
        (4, day(2024, 2, 1), None, 11, 1), (5, day(2024, 2, 1), 11, 99, 1), (6, None, 17, None, None),
    ]
    table = spark.createDataFrame(rows, "slip_id long, returned_at timestamp_ntz, sale_line_id long, return_line_id long, units int")
    return slips.match_returns(table, sales).cache()


def test_slips_find_their_sale_and_return(matched):
    got = {r["slip_id"]: r for r in matched.collect()}
    brief = {k: (r["is_matched"], r["is_booked"], r["delay_days"], r["return_value"]) for k, r in got.items()}
    assert brief == {
        1: (True, True, 10, Decimal(160)), 2: (True, False, 4, Decimal(80)), 3: (True, False, -32, Decimal(110)),
        4: (False, True, None, None), 5: (False, False, None, None), 6: (True, False, None, None),
    }
    assert (got[1]["customer_id"], got[1]["store_label"], got[5]["sku"]) == ("1", "North - SP", None)


def test_baskets(spark):
    line = lambda i, order, sku, units=1: (i, order, "2024-01-01", "1", "S", "P", sku, None, Decimal(1), Decimal(1), None, units, 0)
    rows = [line(1, "a", "x"), line(2, "a", "y"), line(3, "a", "y"), line(4, "b", "x"), line(5, "c", "z"), line(6, None, "x"), line(7, "b", None)]
    got = baskets.product_affinity(fact.sales_fact(staging_from(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("x", "y", 1, 2, 1, 0.5, 1.0, 1.5)]


def test_repeated_uploads(spark):
    books = {"b": [["1", None]], "a": [["1", None]], "c": [["1", ""]], "d": [[None, "1"]], "unlisted": [["1", None]], "empty": []}
    rows = [(f, 0, [f]) for f in books] + [(f, i, cells) for f, data in books.items() for i, cells in enumerate(data, 1)]
    files = spark.createDataFrame([(f, dt.datetime(2024, 1, 1)) for f in "abcd"], "file_name string, modified_at timestamp_ntz")
    got = reuploads.reuploaded_workbooks(spark.createDataFrame(rows, "file_name string, row_index int, cells array<string>"), files)
    assert sorted(tuple(r) for r in got.collect()) == [("b", "a", 1), ("unlisted", "a", 1)]


def test_profile_changes_and_history(spark, sales):
    profile = lambda rows: customers.customer_profile(orders.order_days(fact.sales_fact(staging_from(spark, rows))))
    later = [r for r in GOLDEN_ROWS if r[0] != 14] + [(20, "O99", "2024-02-02", "77", "North", "SP", "K1", None, Decimal(5), Decimal(5), None, 1, 0)]
    got = customers.profile_changes(profile(GOLDEN_ROWS), profile(later)).collect()
    assert sorted((r["customer_id"], r["change"], r["new_net_revenue"]) for r in got) == [("6", "removed", None), ("77", "added", Decimal(5))]
    history = customers.profile_history(orders.order_days(sales), (2023, 2024)).groupBy("anchor_year").count().collect()
    assert len({r["count"] for r in history}) == 1 and len(history) == 2


def test_store_cohorts_add_up_to_month_cohorts(sales):
    parts = customers.ProfileParts(orders.order_days(sales))
    flags = parts.retention_by_first_date()
    total = lambda df: {m: tuple(n) for m, *n in df.groupBy("cohort_month").sum("customers", "retained_30", "retained_365").collect()}
    assert total(reports.store_cohort_retention(flags, (30, 365))) == total(reports.retention_cohorts(flags, (30, 365)))
