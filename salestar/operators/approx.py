"""Approximate answers with stated error bounds, for reports where exact distinct
counts or quantiles would need to hold whole groups.

Distinct customers use HyperLogLog++ sketches and gap quantiles use
Greenwald-Khanna summaries; both merge map-side, so no group is ever
gathered into one task.  Frequent SKUs need no sketch: per-SKU counts combine
map-side into at most one row per SKU and task, which is exact and as cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.config import SALE

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_store_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct known customers per (store_label, month)."""
    return (
        fact.filter(F.col("has_customer") & F.col("order_date").isNotNull())
        .groupBy("store_label", F.trunc("order_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_gap_quantiles(gaps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact gap count and estimated median and 90th percentile per year of order_date."""
    quantiles = F.percentile_approx("gap_days", [0.5, 0.9], accuracy)
    return (
        gaps.filter(F.col("gap_days").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("gaps"), quantiles.alias("q"))
        .select(
            "order_year",
            "gaps",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def frequent_skus(fact: DataFrame, min_share: float = 0.005) -> DataFrame:
    """SKUs with at least min_share of all sale lines that carry a SKU, with their line counts."""
    sales = fact.filter((F.col("movement") == F.lit(SALE)) & F.col("sku").isNotNull())
    counts = sales.groupBy("sku").agg(F.count(F.lit(1)).alias("lines")).withColumn("_k", F.lit(1))
    total = sales.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return (
        counts.join(F.broadcast(total), "_k")
        .filter(F.col("lines") >= F.col("_total") * F.lit(min_share))
        .select("sku", "lines")
    )
