"""Workbook typing, validation, loads, folding and streams on the stored tables, against
plain-Python versions of the same rules."""

import datetime as dt
import os
import re
import shutil
import tempfile
import unicodedata
from decimal import Decimal

import pytest
from salestar.sources.tables import read_feed
from salestar.streaming import feed as feed_streams
PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
EXPONENT = re.compile(r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$")


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


def test_fact_stream_survives_restart(spark, sf001):
    # The stored feed split into two arrival files; the query is stopped after the
    # first file and restarted on the same checkpoint once the second arrives.
    feed_rows = read_feed(spark, sf001).orderBy("feed_id")
    n = feed_rows.count()
    first = feed_rows.limit(n // 2)
    rest = feed_rows.subtract(first)
    incoming = tempfile.mkdtemp(prefix="feed-")
    table = tempfile.mkdtemp(prefix="stream-") + "/fact"
    first.coalesce(1).write.parquet(f"{incoming}/part-a")
    feed_streams.run_sales_fact_stream(spark, f"{incoming}/part-a", table)
    partial = feed_streams.current_sales_fact(spark, table).count()
    assert partial > 0
    assert feed_streams.compact_sales_fact(spark, table) == 0
    assert feed_streams.current_sales_fact(spark, table).count() == partial
    rest.coalesce(1).write.parquet(f"{incoming}/part-b")
    for name in os.listdir(f"{incoming}/part-b"):
        if name.endswith(".parquet"):
            shutil.copy(f"{incoming}/part-b/{name}", f"{incoming}/part-a/{name}")
    feed_streams.run_sales_fact_stream(spark, f"{incoming}/part-a", table)
    final = feed_streams.current_sales_fact(spark, table)
    assert final.count() == final.select("line_id").distinct().count()
    assert feed_streams.read_batches(spark, f"{table}/changelog").select("batch_id").distinct().count() == 2
    assert feed_streams.compact_sales_fact(spark, table) == 1
    compacted = feed_streams.current_sales_fact(spark, table)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, final.collect()))
    batch_table = tempfile.mkdtemp(prefix="stream-") + "/fact"
    all_feed = tempfile.mkdtemp(prefix="feed-")
    feed_rows.coalesce(1).write.parquet(f"{all_feed}/all")
    feed_streams.run_sales_fact_stream(spark, f"{all_feed}/all", batch_table)
    once = feed_streams.current_sales_fact(spark, batch_table)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, once.collect()))
