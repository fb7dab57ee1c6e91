"""Return slips matched to order lines, the return lines that are missing, and how soon sold goods come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.config import RETURN, SALE
from salestar.operators import fact
from salestar.schema import STAGING_COLUMNS
from salestar.sources.line_ids import number_rows


def match_returns(slips: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per slip with the sale it names, the delay in days and the value handed back.

    is_matched and is_booked tell whether the slip's sale and return lines exist
    with that movement.  Line ids are unique, so each slip keeps one row.  Slips
    without an id share a NULL key; they are narrow, and adaptive execution
    splits that side of a left join.
    """
    sold = sales.filter(F.col("movement") == SALE).select(
        F.col("line_id").alias("sale_line_id"), "customer_id", "store_label", "sku", F.col("order_date").alias("sale_date"), "unit_price",
        F.lit(True).alias("is_matched"),
    )
    booked = sales.filter(F.col("movement") == RETURN).select(F.col("line_id").alias("return_line_id"), F.lit(True).alias("is_booked"))
    found = slips.join(sold, "sale_line_id", "left").join(booked, "return_line_id", "left")
    return found.select(
        "slip_id",
        "sale_line_id",
        "return_line_id",
        F.coalesce("is_matched", F.lit(False)).alias("is_matched"),
        F.coalesce("is_booked", F.lit(False)).alias("is_booked"),
        "customer_id",
        "store_label",
        "sku",
        "sale_date",
        F.datediff(F.to_date("returned_at"), "sale_date").alias("delay_days"),
        (F.col("units") * F.col("unit_price")).cast("decimal(38,4)").alias("return_value"),
    )


def return_delay_curve(matched: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and delay, the lines returned then and the share returned by then.

    A line counts once, at its shortest delay.  Lines are counted per SKU before
    the categories are joined, so a popular SKU is one row there.
    """
    first = matched.filter(F.col("is_matched") & (F.col("delay_days") >= 0)).groupBy("sale_line_id", "sku").agg(F.min("delay_days").alias("delay_days"))
    returned = first.groupBy("sku", "delay_days").agg(F.count(F.lit(1)).alias("n"))
    sold = sales.filter(F.col("movement") == SALE).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    category = products.select("sku", "category")
    returned = returned.join(category, "sku", "left").groupBy("category", "delay_days").agg(F.sum("n").alias("returned_lines"))
    sold = sold.join(category, "sku", "left").groupBy(F.col("category").alias("_category")).agg(F.sum("n").alias("sold_lines"))
    so_far = F.sum("returned_lines").over(Window.partitionBy("category").orderBy("delay_days"))
    return returned.join(sold, F.col("category").eqNullSafe(F.col("_category"))).select(
        "category", "delay_days", "returned_lines", "sold_lines", (so_far / F.col("sold_lines")).alias("returned_share")
    )


def unbooked_slips(slips: DataFrame, lines: DataFrame) -> DataFrame:
    """Slips without a return line: slip_id, the staging columns of the sale, the units they take and why they take none.

    Slips take, in order of their id, from the units of their order and product
    that were sold and not yet returned.  reason is NULL where `taken` is positive.
    """
    measured = fact.with_measures(lines)
    sold = measured.filter(F.col("movement") == SALE).select(F.col("line_id").alias("sale_line_id"), *STAGING_COLUMNS, F.lit(True).alias("is_matched"))
    booked = measured.filter(F.col("movement") == RETURN).select(F.col("line_id").alias("return_line_id"))
    open_slips = slips.join(booked, "return_line_id", "left_anti").select("slip_id", "returned_at", "sale_line_id", "units")
    found = open_slips.join(sold, "sale_line_id", "left")
    reason = (
        F.when(F.col("is_matched").isNull(), "no sale")
        .when(F.coalesce(F.col("units") <= 0, F.lit(True)), "no units")
        .when(F.col("order_id").isNull() | F.col("sku").isNull(), "no order or product")
    )
    found = found.withColumn("reason", reason)
    stock = measured.filter(F.col("order_id").isNotNull() & F.col("sku").isNotNull()).groupBy("order_id", "sku").agg(
        (F.sum(F.when(F.col("movement") == SALE, F.col("quantity")).otherwise(0)) - F.sum(F.coalesce("return_units", F.lit(0)))).alias("stock")
    )
    before = F.sum("units").over(Window.partitionBy("order_id", "sku").orderBy("slip_id").rowsBetween(Window.unboundedPreceding, -1))
    left = F.greatest(F.col("stock"), F.lit(0)) - F.coalesce(before, F.lit(0))
    taking = found.filter(F.col("reason").isNull()).join(stock, ["order_id", "sku"]).withColumn("taken", F.least(F.col("units"), left).cast("int"))
    taking = taking.withColumn("reason", F.when(F.col("taken") <= 0, "all units returned")).drop("stock")
    return taking.unionByName(found.filter(F.col("reason").isNotNull()).withColumn("taken", F.lit(0))).drop("is_matched")


def missing_return_lines(unbooked: DataFrame, last_line_id: int) -> DataFrame:
    """slip_id and a new staging line for each slip that takes units, numbered on from last_line_id in slip order."""
    taking = number_rows(unbooked.filter(F.col("reason").isNull()), "slip_id", last_line_id + 1)
    new = {
        "order_ts_text": F.date_format("returned_at", "yyyy-MM-dd HH:mm:ss"),
        "ordered_units": F.lit(0),
        "returned_units": -F.col("taken"),
    }
    return taking.select("slip_id", "line_id", *[new[c].alias(c) if c in new else F.col(c) for c in STAGING_COLUMNS])
