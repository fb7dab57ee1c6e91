"""The feed jobs over a feed stored as one file and as a folder of part files."""

import glob
import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from salestar.plans import streams
from salestar.schema import FEED_SCHEMA


@pytest.fixture(scope="module")
def folders(spark):
    """The same made-up changes, stored both ways."""
    names = [f.name for f in FEED_SCHEMA.fields]
    change = {"op": "upsert", "order_id": "O1", "order_ts_text": "2024-05-01 10:00:00", "store": "North", "province": "SP", "sku": "K1"}
    change |= {"price": Decimal(10), "ordered_units": 1, "returned_units": 0}
    rows = []
    for n in range(12):
        own = {"feed_id": n, "line_id": n % 5, "arrived_at": datetime(2024, 5, 1, 12) + timedelta(hours=n), "customer_code": f"{n % 3}.0"}
        rows.append(tuple((change | own).get(name) for name in names))
    changes = spark.createDataFrame(rows, FEED_SCHEMA)
    parts, single = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="feed-")
    changes.repartition(3).write.parquet(f"{parts}/line_feed.parquet")
    changes.coalesce(1).write.parquet(f"{single}/written")
    os.link(glob.glob(f"{single}/written/*.parquet")[0], f"{single}/line_feed.parquet")
    return single, parts


def results(spark, folders, job):
    single, parts = ([tuple(r) for r in job(spark, folder).collect()] for folder in folders)
    assert sorted(single, key=str) == sorted(parts, key=str)
    return parts


def test_first_purchases(spark, folders):
    assert {(r[0], r[3]) for r in results(spark, folders, streams.stream_customer_first_purchase)} == {("0", 4), ("1", 4), ("2", 4)}


def test_daily_store_revenue(spark, folders):
    (day,) = results(spark, folders, streams.stream_daily_store_revenue)
    assert day[2:4] == (5, Decimal(50))


def test_sales_fact(spark, folders):
    assert sorted((r[0], r[-1]) for r in results(spark, folders, streams.stream_sales_fact)) == [(0, 10), (1, 11), (2, 7), (3, 8), (4, 9)]


def test_repeats(spark, folders):
    assert len(results(spark, folders, streams.stream_dedup_feed)) == 12
