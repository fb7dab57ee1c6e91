"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.config import SALE
from salestar.operators.models import attach


def product_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of SKUs that share an order, with confidence both ways and lift over chance.

    An order counts a SKU once.  Orders with a single SKU count towards the
    number of baskets but stay out of the pairing.
    """
    sold = sales.filter((F.col("movement") == SALE) & F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    baskets = sold.select("order_id", "sku").distinct()
    sizes = baskets.groupBy("order_id").agg(F.count("sku").alias("skus"))
    total = sizes.agg(F.count("order_id").alias("baskets"))
    several = baskets.join(sizes.filter("skus > 1"), "order_id", "left_semi")
    pairs = several.withColumnRenamed("sku", "sku_a").join(several.withColumnRenamed("sku", "sku_b"), "order_id").filter("sku_a < sku_b")
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count("order_id").alias("orders_together"))
    orders = baskets.groupBy("sku").agg(F.count("order_id").alias("orders"))
    counted = together.join(orders.toDF("sku_a", "orders_a"), "sku_a").join(orders.toDF("sku_b", "orders_b"), "sku_b")
    both, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return attach(counted, total).select(
        "sku_a",
        "sku_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"),
        (both * F.col("baskets") / (a * b)).alias("lift"),
    )
