"""Repeated deliveries across micro-batches, restarts and compaction, against a plain loop."""

import os
import random
import tempfile
from datetime import datetime, timedelta

from salestar.schema import FEED_SCHEMA
from salestar.streaming import feed


def change(feed_id, line_id, op, store, cost):
    """A made-up change with a few values set."""
    values = {"feed_id": feed_id, "line_id": line_id, "op": op, "store": store, "cost": cost}
    values["arrived_at"] = datetime(2024, 1, 1) + timedelta(minutes=feed_id // 3)
    return tuple(values.get(f.name) for f in FEED_SCHEMA.fields)


def test_repeats_are_dropped_across_batches(spark):
    rng = random.Random(3)
    rows = [change(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["upsert", "upsert", "delete"]), rng.choice([None, "", "A"]), None) for i in range(300)]
    names = [f.name for f in FEED_SCHEMA.fields]
    last, want = {}, []
    for row in rows:
        r = dict(zip(names, row))
        value = r["op"], r["store"]
        if last.get(r["line_id"]) != value:
            want.append((r["feed_id"], r["line_id"], r["arrived_at"], r["op"]))
        last[r["line_id"]] = value
    folder, table = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-") + "/feed"
    assert feed.kept_changes(spark, table).count() == 0
    for n, cut in enumerate([(0, 90), (90, 180), (180, 180), (180, 300)]):
        part = spark.createDataFrame(rows[slice(*cut)], FEED_SCHEMA).coalesce(1)
        part.write.parquet(f"{folder}/part-{n}")
        found = next(f for f in os.listdir(f"{folder}/part-{n}") if f.endswith(".parquet"))
        os.makedirs(f"{folder}/incoming", exist_ok=True)
        os.link(f"{folder}/part-{n}/{found}", f"{folder}/incoming/{n}.parquet")
        feed.run_dedup_stream(spark, f"{folder}/incoming", table)
        if n == 1:
            assert feed.compact_dedup(spark, table) == 1
    assert sorted(tuple(r) for r in feed.kept_changes(spark, table).collect()) == want
