"""Bringing the published star schema up to date with newly loaded lines.

New lines are appended: to staging, to the fact and to the order-day rows, none
of which is rewritten.  Only the customers, products and stores that the new
lines touch get new rows in the other relations.  A customer is touched by own
new lines, and by losing or gaining an order whose discounted lines changed.
Publishing is one small write, so a run stopped before it leaves the previous
state, and the next run finds the same lines still to be added.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.config import ProfileSettings
from salestar.operators import customers, dimensions, fact, orders
from salestar.plans import publish
from salestar.sources import load

# A relation in more parts than this is built anew, which keeps reading it cheap.
MOST_PARTS = 32


class Increment:
    """The parts that new lines add to each published relation."""

    def __init__(self, spark: SparkSession, root: str, published: dict, lines: list[str], settings: ProfileSettings):
        self.spark, self.settings, self.new_lines = spark, settings, lines
        self.folder = f"{root}/increments/{uuid.uuid4().hex}"
        self.relations = {name: list(parts) for name, parts in published["relations"].items()}
        self.before = {name: list(parts) for name, parts in self.relations.items()}

    def _store(self, name: str, rows: DataFrame) -> str:
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        return f"{self.folder}/{name}"

    def _add(self, name: str, rows: DataFrame, replaced: str | None = None) -> DataFrame:
        path = self._store(name, rows)
        self.relations[name].append({"rows": path} | ({"replaced": replaced} if replaced else {}))
        return self.spark.read.parquet(path)

    def _owners(self, days: DataFrame) -> DataFrame:
        return customers.order_discount_status(days).select("customer_id")

    def write(self) -> dict[str, list[dict]]:
        """Store all new parts and return the relations with them."""
        read = self.spark.read.parquet
        lines = publish.read_lines(self.spark, self.new_lines)
        self.relations["staging"] += [{"rows": p} for p in self.new_lines]
        sales = self._add("sales_fact", fact.sales_fact(lines))
        new_days = self._add("order_days", orders.order_days(sales))
        old_days = publish.read_relation(self.spark, self.before["order_days"])
        days = old_days.unionByName(new_days)

        same_orders = customers.among(old_days, new_days.select("order_id").distinct(), "order_id")
        owners = self._owners(same_orders).unionByName(self._owners(same_orders.unionByName(new_days)))
        touched = self._store("touched_customers", new_days.select("customer_id").unionByName(owners).distinct())
        own_days = read(self._store("touched_days", days.join(read(touched), "customer_id", "left_semi")))
        gaps = self._add("order_gaps", customers.ProfileParts(own_days, self.settings).gaps, touched)
        parts = customers.ProfileParts(
            own_days, self.settings, order_rows=customers.among(days, own_days.select("order_id").distinct(), "order_id"), gaps=gaps
        )
        profile = self._add("customer_profile", parts.profile(), touched)
        self._add("dim_customer", customers.dim_customer(own_days.select("customer_id", "has_customer"), profile), touched)

        stores = publish.read_relation(self.spark, self.before["dim_store"]).select(F.struct("store", "province").alias("place"))
        places = dimensions.dim_store(lines).withColumn("place", F.struct("store", "province"))
        self._add("dim_store", customers.among(places, stores, "place", "left_anti").drop("place"))
        products = self._store("touched_products", lines.filter(F.col("sku").isNotNull()).select("sku").distinct())
        staging = publish.read_lines(self.spark, [p["rows"] for p in self.relations["staging"]])
        self._add("dim_product", dimensions.dim_product(staging.join(read(products), "sku", "left_semi")), products)
        return self.relations


def append_and_refresh(
    spark: SparkSession,
    sheet_files: DataFrame,
    sheet_rows: DataFrame,
    staging_path: str,
    root: str,
    since: str | None = None,
    settings: ProfileSettings = ProfileSettings(),
) -> DataFrame:
    """Append new workbooks to the stored staging table and bring all published relations up to date with it.

    `since` is as in the incremental load, whose batches are kept under
    root/loads.  Staging is the table at staging_path with these batches; it is
    referred to, not copied.  The first run, one with other settings, and one
    after MOST_PARTS parts build the relations in full; any other run adds to
    them.  Returns relation, row_count and net_revenue, which is NULL for
    relations without revenue.
    """
    loads = f"{root}/loads"
    load.load_workbooks_incremental(spark, sheet_files, sheet_rows, publish.read_lines(spark, [staging_path]), loads, since)
    batches = load.appended_batches(spark, loads)
    published = publish.published_manifest(spark, root)
    if not published:
        publish.refresh_from_lines(spark, [staging_path], root, settings)
        published = publish.published_manifest(spark, root)
    elif published["settings"] != json.loads(json.dumps(asdict(settings))) or len(published["relations"]["sales_fact"]) > MOST_PARTS:
        publish.refresh_from_lines(spark, [p["rows"] for p in published["relations"]["staging"]], root, settings, published["batches"])
        published = publish.published_manifest(spark, root)
    new = {name: path for name, path in batches.items() if name not in published["batches"]}
    if new:
        relations = Increment(spark, root, published, list(new.values()), settings).write()
        publish.publish_manifest(spark, root, published["run"], relations, [*published["batches"], *new], settings)
    return publish.revenue_totals(publish.published_tables(spark, root))
