"""Edge cases of single operators on made-up rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from salestar.functions import dates
from salestar.functions.numbers import round_ratio
from salestar.operators import customers, fact
from tests.fixtures import staging_from

D = Decimal


def test_null_price_sale(spark):
    rows = [(1, "O1", "2024-01-01", "1", "S", "P", "K", "C", D(10), None, D(5), 1, 0)]
    r = fact.sales_fact(staging_from(spark, rows)).first()
    assert r["movement"] == "sale"
    assert r["net_revenue"] is None and r["discount"] is None and r["surcharge"] is None
    assert r["has_discount"] is False
    assert r["discounted_revenue"] == 0 and r["undiscounted_revenue"] == 0


def test_inconsistent_units_are_review(spark):
    units = [(0, 0), (1, None), (0, 1), (-1, 0), (None, None), (2, -2)]
    rows = [(i, "O", "2024-01-01", "1", "S", "P", "K", "C", D(1), D(1), D(1), o, r) for i, (o, r) in enumerate(units)]
    got = {r["line_id"]: r["movement"] for r in fact.add_movement(staging_from(spark, rows)).collect()}
    assert set(got.values()) == {"review"}


def test_timestamp_text(spark):
    df = spark.createDataFrame(
        [("2024-01-02",), ("2024-01-02 03:04:05.678",), ("2024-02-30",), ("junk",), (" 2024-01-02",), (None,)], "t string"
    )
    got = df.select(dates.order_date(F.col("t")).alias("d"), dates.order_timestamp(F.col("t")).alias("ts")).collect()
    assert str(got[0]["ts"]) == "2024-01-02 00:00:00"
    assert str(got[1]["ts"]) == "2024-01-02 03:04:05" and str(got[1]["d"]) == "2024-01-02"
    assert got[2]["d"] is None and got[2]["ts"] is None
    assert got[3]["d"] is None and got[4]["d"] is None and got[5]["ts"] is None


def test_timestamp_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = df.select(dates.order_timestamp(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(a) == "2024-03-10 02:30:00"


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 40, D("12345496"), D("100000000"))], "k int, n int, p decimal(38,4), r decimal(38,4)")
    row = df.select(
        round_ratio(F.col("k") * 100, F.col("n"), 0).alias("share"),
        round_ratio(F.col("k") * 100, F.col("n"), 0).alias("share_fast"),
        round_ratio(F.col("p") * 100, F.col("r"), 3).alias("margin"),
        round_ratio(F.col("p") * 100, F.col("r"), 3).alias("margin_fast"),
        round_ratio(-F.col("p") * 100, F.col("r"), 3).alias("negative"),
        round_ratio(F.col("p"), F.lit(0), 3).alias("zero"),
    ).first()
    assert row["share"] == 58 and row["share_fast"] == 58
    assert row["margin"] == D("12.345") and row["margin_fast"] == D("12.345")
    assert row["negative"] == D("-12.345")
    assert row["zero"] is None


def test_share_of_one_in_three_is_not_discount_driven(spark):
    df = spark.createDataFrame([(1, 3), (23, 40)], "discounted_orders long, order_count long")
    cols = customers.discount_affinity_columns(33.33)
    got = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert (got[0]["discount_share_pct"], got[0]["is_discount_customer"]) == (33, False)
    assert (got[1]["discount_share_pct"], got[1]["is_discount_customer"]) == (58, True)
