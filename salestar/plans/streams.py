"""Streaming jobs over the change feed stored in a tables folder (file `line_feed.parquet`).

Each job runs its streaming query until the feed available now is consumed,
then returns the table the stream maintains.  A fresh table folder (with its
own checkpoint) is used per call; a long-running deployment points the same
functions at a fixed folder and keeps the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestar.plans.storage import new_table_path
from salestar.streaming import feed

FEED_FILE = "line_feed.parquet"


def stream_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    table = new_table_path(spark, "stream_sales_fact")
    feed.run_sales_fact_stream(spark, folder, table, FEED_FILE)
    return feed.current_sales_fact(spark, table)


def stream_daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    table = new_table_path(spark, "stream_daily_store_revenue")
    feed.run_daily_store_revenue_stream(spark, folder, table, FEED_FILE)
    return feed.daily_store_revenue(spark, table)


def stream_dedup_feed(spark: SparkSession, folder: str) -> DataFrame:
    table = new_table_path(spark, "stream_dedup_feed")
    feed.run_dedup_stream(spark, folder, table, FEED_FILE)
    return feed.kept_changes(spark, table)


def stream_customer_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    table = new_table_path(spark, "stream_customer_first_purchase")
    feed.run_first_purchase_stream(spark, folder, table, FEED_FILE)
    return feed.customer_first_purchase(spark, table)
