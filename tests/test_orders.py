"""Purchase sequence and line order against plain Python, with customers who span several parts."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from salestar.operators import orders


@pytest.fixture
def many_parts(spark):
    """Sorting deals rows to 16 parts, so that the customers below continue from part to part."""
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_customers_in_several_parts_are_numbered_through(spark, many_parts):
    rng = random.Random(8)
    day = lambda: None if rng.random() < 0.6 else datetime.date(2024, 1, rng.randrange(1, 4))
    events = {("walk-in", f"o{rng.randrange(5000):04d}", day()) for _ in range(900)} | {(f"c{n % 40}", f"o{n}", day()) for n in range(120)}
    events |= {("walk-in", None, None), ("zz", None, datetime.date(2024, 1, 1))}
    table = spark.createDataFrame(sorted(events, key=str), "customer_id string, order_id string, order_date date")
    got = sorted((tuple(r) for r in orders.sequenced_events(table).collect()), key=lambda r: (r[0], r[3]))
    first = lambda x: (x is not None, x)
    want, before = [], (None,) * 3
    for c, o, d in sorted(events, key=lambda e: (e[0], first(e[2]), first(e[1]))):
        same = before[0] == c
        want.append((c, o, d, want[-1][3] + 1 if same else 1, *(before[1:] if same else (None, None))))
        before = (c, o, d)
    assert got == want


def test_moments_sort_lines_by_date_time_and_id(spark):
    rows = [
        (i, t and t[:10] + " " + t[11:19])
        for i, t in [(5, None), (2**62, None), (-7, None), (1, "0001-01-01 00:00:00"), (3, "2024-02-29 23:59:59"), (2, "2024-02-29 23:59:59"), (9, "2024-03-01 00:00:00"), (4, "9999-12-31 23:59:59")]
    ]
    lines = spark.createDataFrame(rows, "line_id long, t string").select("line_id", F.col("t").cast("timestamp_ntz").alias("order_ts"), F.to_date("t").alias("order_date"))
    undated_time = lines.filter("line_id = 9").select(F.lit(100).cast("long").alias("line_id"), F.lit(None).cast("timestamp_ntz").alias("order_ts"), "order_date")
    lines = lines.unionByName(undated_time).withColumn("moment", orders.line_moment(F.col("order_date"), F.col("order_ts"), F.col("line_id")))
    assert lines.filter("moment IS NULL").count() == 0
    by = lambda *c: [r["line_id"] for r in lines.orderBy(*c).collect()]
    assert by("moment") == by("order_date", "order_ts", "line_id") == [-7, 5, 2**62, 1, 2, 3, 100, 9, 4]
