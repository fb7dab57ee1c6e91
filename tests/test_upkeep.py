"""Line history, missing returns and repaired gaps on small rows made up for the tests."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from salestar.operators import history, repair
from salestar.plans import upkeep
from salestar.schema import FEED_SCHEMA
from salestar.sources.feed import merge_line_feed
from tests.fixtures import staging_from


def line(i, store="N", **values):
    names = ("order_id", "order_ts_text", "customer_code", "store", "province", "sku", "category", "full_price", "price", "cost", "ordered_units", "returned_units")
    row = dict(zip(names, ("o1", "2024-01-05", "7", store, "P", "k", "C", Decimal("9.0000"), Decimal("5.0000"), Decimal("2.0000"), 1, 0))) | values
    return (i, *row.values())


def made_up_feed(rng, n):
    at = lambda: datetime.datetime(2024, rng.randrange(1, 5), rng.randrange(1, 6))
    arrived = sorted(at() for _ in range(n))
    return [(k, t, rng.choice(["upsert", "upsert", "delete"]), *line(rng.randrange(8), rng.choice(["N", "S", None]))) for k, t in enumerate(arrived)]


def versions_by_hand(staging, feed):
    current = {row[0]: (row[1:], None) for row in staging}
    last = {(c[3], c[1]): c for c in feed}  # the greatest feed_id of each line and time
    closed = []
    for _, at, op, i, *values in sorted(last.values(), key=lambda c: c[1]):
        state = tuple(values) if op == "upsert" else None
        old = current.get(i)
        if state == (old and old[0]):
            continue
        if old:
            closed.append((i, *old[0], old[1], at))
            del current[i]
        if state:
            current[i] = (state, at)
    return closed + [(i, *values, start, None) for i, (values, start) in current.items()]


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_history_of_lines(spark, tmp_path):
    rng = random.Random(6)
    staging = [line(i) for i in range(5)]
    feed = made_up_feed(rng, 60)
    lines, changes = staging_from(spark, staging), spark.createDataFrame(feed, FEED_SCHEMA)
    want = sorted(map(repr, versions_by_hand(staging, feed)))
    extended = upkeep.extend_stored_history(spark, lines, changes, str(tmp_path / "all"))
    assert rows(extended) == want
    assert rows(extended.filter("valid_to IS NULL").drop("valid_from", "valid_to")) == rows(merge_line_feed(lines, changes))
    assert rows(upkeep.extend_stored_history(spark, lines, changes, str(tmp_path / "all"))) == want
    half = F.col("arrived_at") < F.lit("2024-03-01").cast("timestamp_ntz")
    upkeep.extend_stored_history(spark, lines, changes.filter(half), str(tmp_path / "two"))
    assert rows(upkeep.extend_stored_history(spark, lines, changes.filter(~half), str(tmp_path / "two"))) == want
    months = history.month_restatements(extended).orderBy("change_month").collect()
    before = sum(Decimal(5) for _ in staging)
    for m in months:
        before += m["revenue_added"] - m["revenue_removed"]
        assert m["revenue_after"] == before


def test_missing_returns_are_booked_once(spark, tmp_path):
    lines = staging_from(spark, [
        line(1, ordered_units=3), line(2, ordered_units=0, returned_units=-1), line(3, order_id=None), line(4, order_id="o2", ordered_units=1), line(5, order_id="o2", ordered_units=2, returned_units=-1),
    ])
    day = datetime.datetime(2024, 2, 1, 10, 0, 0, 900000)
    slips = [(10, day, 1, 2, 1, "booked"), (12, None, 1, None, 1, "x"), (11, day, 1, 99, 1, "x"), (13, day, 1, None, 5, "x"), (14, day, 3, None, 1, "x"), (15, day, None, None, 1, "x"), (16, day, 4, None, 0, "x"), (17, day, 4, None, 4, "x"), (18, day, 5, None, 1, "x")]
    table = spark.createDataFrame(slips, "slip_id long, returned_at timestamp_ntz, sale_line_id long, return_line_id long, units int, reason string")
    for _ in range(2):
        got = upkeep.book_returns(spark, table, lines, str(tmp_path)).orderBy("slip_id").collect()
        assert [(r["slip_id"], r["line_id"], r["order_id"], r["order_ts_text"], r["returned_units"]) for r in got] == [
            (11, 6, "o1", "2024-02-01 10:00:00", -1), (12, 7, "o1", None, -1), (17, 8, "o2", "2024-02-01 10:00:00", -1),
        ]
    aside = {r["slip_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "set_aside" / "*")).collect()}
    assert aside == {13: "all units returned", 14: "no order or product", 15: "no sale", 16: "no units", 18: "no sale"}


def test_gaps_are_filled_from_the_nearest_lines(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_BITS", 2)
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    lines = [
        line(i, pick("N", None), order_id=pick(None, f"o{rng.randrange(15)}"), customer_code=pick(None, "5", "5.0", "6"), province=pick("P", None), sku=pick(None, "k", "k", "m"), cost=pick(None, None, Decimal(0), Decimal(i)))
        for i in rng.sample(range(1, 200), 80)
    ]
    orders, products = defaultdict(lambda: [set(), set(), set()]), defaultdict(dict)
    for i, o, _, c, s, p, k, *_, cost, _, _ in lines:
        for seen, v in zip(orders[o], (c and c.split(".")[0], s, p)):
            seen.update({v} - {None})
        if cost:
            products[k][i] = cost
    want = {}
    for i, o, _, c, s, p, k, *_, cost, _, _ in lines:
        agreed = [next(iter(v)) if o and len(v) == 1 else None for v in orders[o]]
        known = products[k] if k else {}
        near = max((j for j in known if j < i), default=min((j for j in known if j > i), default=None))
        names = [n for n, v, fill in (("cost", cost or None, near), ("customer_code", c, agreed[0]), ("province", p, agreed[2]), ("store", s, agreed[1])) if v is None and fill is not None]
        want[i] = (c or agreed[0], s or agreed[1], p or agreed[2], known[near] if not cost and near else cost, names)
    repaired = repair.repair_staging(staging_from(spark, lines))
    assert {r["line_id"]: (r["customer_code"], r["store"], r["province"], r["cost"], r["filled_columns"]) for r in repaired.collect()} == want
    assert repair.repair_staging(repaired.drop("filled_columns")).filter(F.size("filled_columns") > 0).count() == 0
