"""Fill missing customers, stores and costs of staging lines from lines of the same order or product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.schema import STAGING_COLUMNS

FROM_ORDER = ("customer_code", "store", "province")
# Lines of a product are searched in blocks of 2^20 line ids, so a popular product is spread over many tasks.
BLOCK_BITS = 20


def _order_values(lines: DataFrame) -> DataFrame:
    """Per order with a gap in a column, the value that its other lines agree on, as fill_<column>."""
    values = lines.filter(F.col("order_id").isNotNull()).select(
        "order_id", F.substring_index("customer_code", ".", 1).alias("customer_code"), "store", "province"
    )
    gaps = values.filter(reduce(lambda a, b: a | b, (F.col(c).isNull() for c in FROM_ORDER))).select("order_id").distinct()
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"fill_{c}") for c in FROM_ORDER]
    return values.join(gaps, "order_id", "left_semi").groupBy("order_id").agg(*agreed)


def _product_costs(lines: DataFrame) -> DataFrame:
    """Per line without a cost, that of the nearest earlier line of its product, else of the nearest later one, as fill_cost."""
    costs = lines.filter(F.col("sku").isNotNull()).select(
        "line_id", "sku", F.shiftright("line_id", BLOCK_BITS).alias("block"), F.when(F.col("cost") != 0, F.col("cost")).alias("known")
    )
    with_cost = F.when(F.col("known").isNotNull(), F.col("line_id"))
    blocks = costs.groupBy("sku", "block").agg(F.min_by("known", with_cost).alias("first"), F.max_by("known", with_cost).alias("last"))
    by_block = Window.partitionBy("sku").orderBy("block")
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    around = blocks.select(
        "sku", "block",
        F.last("last", ignorenulls=True).over(by_block.rowsBetween(*earlier)).alias("block_before"),
        F.first("first", ignorenulls=True).over(by_block.rowsBetween(*later)).alias("block_after"),
    )
    by_line = Window.partitionBy("sku", "block").orderBy("line_id")
    within = costs.select(
        "*",
        F.last("known", ignorenulls=True).over(by_line.rowsBetween(*earlier)).alias("before"),
        F.first("known", ignorenulls=True).over(by_line.rowsBetween(*later)).alias("after"),
    ).filter(F.col("known").isNull())
    nearest = F.coalesce("before", "block_before", "after", "block_after").alias("fill_cost")
    return within.join(around, ["sku", "block"]).select("line_id", nearest)


def repair_staging(lines: DataFrame) -> DataFrame:
    """All lines with gaps filled where other lines tell the value, and filled_columns, the names of the columns filled.

    A missing customer, store or province comes from the lines of the same order
    if these agree on one; customers are compared and filled in as customer ids.
    A missing or zero cost comes from the nearest line of the same product.
    Values that are present never change.
    """
    filled = lines.join(_order_values(lines), "order_id", "left").join(_product_costs(lines), "line_id", "left")
    missing = {c: F.col(c).isNull() for c in FROM_ORDER} | {"cost": F.coalesce(F.col("cost") == 0, F.lit(True))}
    fills = {c: gap & F.col(f"fill_{c}").isNotNull() for c, gap in missing.items()}
    names = F.array_compact(F.array(*[F.when(fills[c], F.lit(c)) for c in sorted(fills)]))
    columns = [F.when(fills[c], F.col(f"fill_{c}")).otherwise(F.col(c)).alias(c) if c in fills else F.col(c) for c in STAGING_COLUMNS]
    return filled.select("line_id", *columns, names.alias("filled_columns"))
