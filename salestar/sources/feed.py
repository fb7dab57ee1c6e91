"""Applying the change feed to staging: latest change per line wins.

The feed is reduced to one number per line_id, that of its last change, which
hash aggregation combines map-side; a join then picks the change.  Staging lines
without a change are kept by an anti-join.  Everything shuffles on the line_id,
of which no value is frequent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.schema import STAGING_COLUMNS


def change_moment(arrived_at: Column, feed_id: Column) -> Column:
    """A number that sorts changes by (arrived_at, feed_id)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), arrived_at)
    return micros.cast("decimal(18,0)") * F.lit(Decimal(1 << 64)) + feed_id.cast("decimal(20,0)")


def latest_changes(feed: DataFrame) -> DataFrame:
    """One row per line_id: its last change by (arrived_at, feed_id)."""
    changes = feed.withColumn("moment", change_moment(F.col("arrived_at"), F.col("feed_id")))
    last = changes.groupBy("line_id").agg(F.max("moment").alias("moment"))
    return changes.join(last, ["line_id", "moment"]).select("line_id", "feed_id", "arrived_at", "op", *STAGING_COLUMNS)


def merge_line_feed(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Staging with the feed applied: upserts replace or add lines, deletes remove them."""
    latest = latest_changes(feed)
    untouched = staging.join(latest.select("line_id"), "line_id", "left_anti")
    upserted = latest.filter(F.col("op") == F.lit("upsert")).select("line_id", *STAGING_COLUMNS)
    return untouched.select("line_id", *STAGING_COLUMNS).unionByName(upserted)
