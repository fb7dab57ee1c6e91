"""Boundary values with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salestar.functions.dates import order_timestamp
from salestar.functions.numbers import round_ratio
from salestar.operators import models, reports
from salestar.operators.graph import connected_components


def test_ratio_beyond_64_bits(spark):
    df = spark.createDataFrame(
        [(Decimal("-99999999999999.0000"), Decimal("0.0001")), (Decimal("1"), Decimal("3")), (Decimal("-5"), Decimal("1000")), (Decimal("1"), Decimal("0"))],
        "n decimal(18,4), d decimal(18,4)",
    )
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("-999999999999990000.00"), Decimal("0.33"), Decimal("-0.01"), None]


def test_date_before_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "t string")
    assert [r[0] for r in df.select(order_timestamp(F.col("t"))).collect()] == [None, dt.datetime(2024, 1, 1)]


def test_price_at_exactly_the_limit_is_no_outlier(spark):
    prices = ["0.70", "0.70", "0.70", "1.05", "1.06", "0.35", "0.34"]
    fact = spark.createDataFrame(
        [(i, "K", "sale", Decimal(p)) for i, p in enumerate(prices)], "line_id long, sku string, movement string, unit_price decimal(18,4)"
    )
    assert sorted(r["line_id"] for r in reports.price_outliers(fact).collect()) == [4, 6]


def test_long_chain_is_one_component(spark):
    n = 300
    order = [x for i in range(n // 2) for x in (i, n - 1 - i)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (950, 950), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(n), 0), 900: 900, 901: 900, 950: 950}


def test_forecast_follows_a_line_and_covers_lines_without_a_store(spark):
    months = [(y, m) for y in (2022, 2023) for m in range(1, 13)]
    rows = [(store, dt.date(y, m, 28 if m < 12 else 31), float(100 + 10 * k)) for store in ("A", None) for k, (y, m) in enumerate(months)]
    rows.append(("A", dt.date(2024, 1, 5), 7.0))
    fact = spark.createDataFrame(rows, "store_label string, order_date date, net_revenue double")
    history = models.monthly_store_revenue(fact)
    assert history.agg(F.max("month")).first()[0] == dt.date(2023, 12, 1)
    got = {(r["store_label"], r["month"]): float(r["forecast_net_revenue"]) for r in models.forecast_monthly_revenue(history, 1).collect()}
    assert got.keys() == {("A", dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))}
    assert all(abs(v - 340) < 1 for v in got.values())
