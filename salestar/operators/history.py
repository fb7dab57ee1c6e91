"""Every version of every order line, and how sales months were restated by later changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.operators import fact
from salestar.schema import STAGING_COLUMNS


def first_versions(staging: DataFrame) -> DataFrame:
    """Staging as a history: one current version per line, without a known beginning."""
    never = F.lit(None).cast("timestamp_ntz")
    return staging.select("line_id", *STAGING_COLUMNS, never.alias("valid_from"), never.alias("valid_to"))


def extend_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The history with the feed's changes applied: line_id, its 12 columns, valid_from and valid_to.

    An upsert begins a version and ends the current one, a delete only ends it.
    Of changes to a line at the same time the one with the greatest feed_id
    counts, and a change that leaves the line as it was does nothing.  Changes no
    later than a line's last recorded one were applied before and are skipped, so
    a feed can be applied again.  A change depends only on the one before it, so
    one sort per line is enough.
    """
    values = F.struct(*STAGING_COLUMNS)
    stored = history.select(
        "line_id", *STAGING_COLUMNS, "valid_from", "valid_to", F.lit(True).alias("stored"), F.lit(None).cast("bigint").alias("feed_id"),
        F.when(F.col("valid_to").isNull(), values).alias("state"),
    )
    changes = feed.select(
        "line_id", *STAGING_COLUMNS, F.col("arrived_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(False).alias("stored"), "feed_id", F.when(F.col("op") == "upsert", values).alias("state"),
    )
    line = Window.partitionBy("line_id")
    in_order = line.orderBy(F.desc("stored"), "valid_from", "feed_id")
    recorded = F.max(F.when(F.col("stored"), F.greatest("valid_from", "valid_to"))).over(line)
    outdone = F.coalesce(F.lead("valid_from").over(in_order) == F.col("valid_from"), F.lit(False))
    rows = stored.unionByName(changes).withColumns({"recorded": recorded, "outdone": outdone})
    news = ~F.col("outdone") & (F.col("recorded").isNull() | (F.col("valid_from") > F.col("recorded")))
    rows = rows.filter(F.col("stored") | news).withColumn("before", F.lag("state").over(in_order))
    rows = rows.filter(F.col("stored") | ~F.col("state").eqNullSafe(F.col("before")))
    rows = rows.withColumn("valid_to", F.coalesce("valid_to", F.lead("valid_from").over(in_order)))
    return rows.filter(F.col("stored") | F.col("state").isNotNull()).select("line_id", *STAGING_COLUMNS, "valid_from", "valid_to")


def month_restatements(history: DataFrame) -> DataFrame:
    """Net revenue that each month of changes added to and removed from each sales month, and what it then came to.

    Undated versions form a sales month NULL.  Revenue known from the start has
    no month of change; it is part of every later sum.
    """
    month = lambda moment: F.trunc(F.to_date(moment), "month")
    nothing = F.lit(0).cast("decimal(38,4)")
    revenue = F.coalesce("net_revenue", nothing)
    entry = lambda moment, added, removed: F.struct(month(moment).alias("change_month"), added.alias("added"), removed.alias("removed"))
    begun, ended = entry(F.col("valid_from"), revenue, nothing), entry(F.col("valid_to"), nothing, revenue)
    versions = fact.add_signed_revenue(fact.add_order_dates(history))
    entries = versions.select(
        F.trunc("order_date", "month").alias("sales_month"),
        F.explode(F.when(F.col("valid_to").isNull(), F.array(begun)).otherwise(F.array(begun, ended))).alias("e"),
    )
    sums = entries.groupBy("sales_month", "e.change_month").agg(
        F.sum("e.added").cast("decimal(38,4)").alias("revenue_added"), F.sum("e.removed").cast("decimal(38,4)").alias("revenue_removed")
    )
    so_far = F.sum(F.col("revenue_added") - F.col("revenue_removed")).over(Window.partitionBy("sales_month").orderBy("change_month"))
    return sums.withColumn("revenue_after", so_far.cast("decimal(38,4)")).filter(F.col("change_month").isNotNull())
