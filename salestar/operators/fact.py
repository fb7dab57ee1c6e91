"""The sales fact: one row per staging line with movement, dates and signed measures.

Every function here is a projection of the staging table, so the whole fact is
one scan-and-project stage with no shuffle.  `with_measures` adds all derived
columns; the `add_*` functions add one group of them (Catalyst prunes the
rest), and `sales_fact` keeps the fact's 32 columns.

Sign convention: +1 on a sale, -1 on a return, NULL on a review line, so every
signed measure is NULL on review lines.  Money stays in exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.config import RETURN, REVIEW, SALE
from salestar.functions import dates, text
from salestar.functions.numbers import round_ratio

AMOUNT = "decimal(38,4)"


def movement(ordered: Column, returned: Column) -> Column:
    """'sale' if ordered > 0 and returned = 0; 'return' if ordered = 0 and returned < 0; else 'review'."""
    return (
        F.when((ordered > 0) & (returned == 0), F.lit(SALE))
        .when((ordered == 0) & (returned < 0), F.lit(RETURN))
        .otherwise(F.lit(REVIEW))
    )


def sign(ordered: Column, returned: Column) -> Column:
    """+1 on a sale, -1 on a return, NULL on a review line."""
    return F.when((ordered > 0) & (returned == 0), F.lit(1)).when(
        (ordered == 0) & (returned < 0), F.lit(-1)
    )


def add_movement(df: DataFrame) -> DataFrame:
    return df.withColumn("movement", movement(F.col("ordered_units"), F.col("returned_units")))


def add_order_dates(df: DataFrame) -> DataFrame:
    t = F.col("order_ts_text")
    return df.withColumns({"order_date": dates.order_date(t), "order_ts": dates.order_timestamp(t)})


def add_customer(df: DataFrame) -> DataFrame:
    code = F.col("customer_code")
    return df.withColumns({"customer_id": text.customer_id(code), "has_customer": code.isNotNull()})


def add_store_label(df: DataFrame) -> DataFrame:
    return df.withColumn("store_label", text.store_label(F.col("store"), F.col("province")))


def with_measures(df: DataFrame) -> DataFrame:
    """df (with the staging columns) plus every derived fact column.

    The columns are built in stages that refer to the previous stage's
    columns: sign, quantity and prices first, then the signed amounts, then
    the discount split, profit and margin.  Catalyst keeps a stage apart when
    inlining it would repeat non-trivial expressions, so each intermediate is
    computed once per line instead of once per column that uses it.
    """
    ordered, returned = F.col("ordered_units"), F.col("returned_units")
    full_price, price, cost = F.col("full_price"), F.col("price"), F.col("cost")
    t, code = F.col("order_ts_text"), F.col("customer_code")
    base = df.withColumns(
        {
            "_sign": sign(ordered, returned),
            "quantity": (ordered - returned).cast("int"),
            "list_price": F.when(full_price.isNull() | (full_price == 0), price)
            .otherwise(full_price)
            .cast("decimal(18,4)"),
            "unit_price": price.cast("decimal(18,4)"),
            "unit_cost": F.coalesce(cost, F.lit(0)).cast("decimal(18,4)"),
            "order_date": dates.order_date(t),
            "order_ts": dates.order_timestamp(t),
            "customer_id": text.customer_id(code),
            "has_customer": code.isNotNull(),
            "has_store": F.col("store").isNotNull(),
            "has_sku": F.col("sku").isNotNull(),
            "has_list_price": F.coalesce(full_price != 0, F.lit(False)),
            "has_cost": F.coalesce(cost != 0, F.lit(False)),
            "store_label": text.store_label(F.col("store"), F.col("province")),
        }
    )
    s, q = F.col("_sign"), F.col("quantity")
    lp, up, uc = F.col("list_price"), F.col("unit_price"), F.col("unit_cost")
    signed = base.withColumns(
        {
            "movement": F.when(s == 1, F.lit(SALE)).when(s == -1, F.lit(RETURN)).otherwise(F.lit(REVIEW)),
            "_signed_q": s * q,
            "line_value": (q * price).cast(AMOUNT),
            "return_units": F.when(s == 1, F.lit(0)).when(s == -1, q).cast("int"),
            "return_value": F.when(s == 1, F.lit(0)).when(s == -1, q * up).cast(AMOUNT),
        }
    )
    sq = F.col("_signed_q")
    amounts = signed.withColumns(
        {
            "net_units": sq.cast("int"),
            "net_revenue": (sq * up).cast(AMOUNT),
            "gross_revenue": (sq * lp).cast(AMOUNT),
            "cogs": (sq * uc).cast(AMOUNT),
            "discount": F.when(s.isNotNull() & (lp > up), sq * (lp - up))
            .when(s.isNotNull() & (lp <= up), F.lit(0))
            .cast(AMOUNT),
            "surcharge": F.when(s.isNotNull() & (up > lp), sq * (up - lp))
            .when(s.isNotNull() & (up <= lp), F.lit(0))
            .cast(AMOUNT),
        }
    )
    net, disc = F.col("net_revenue"), F.col("discount")
    split = amounts.withColumns(
        {
            "has_discount": F.coalesce(disc != 0, F.lit(False)),
            "discounted_revenue": F.when(disc != 0, net).otherwise(F.lit(0)).cast(AMOUNT),
            "undiscounted_revenue": F.when(disc == 0, net).otherwise(F.lit(0)).cast(AMOUNT),
            "gross_profit": (net - F.col("cogs")).cast(AMOUNT),
        }
    )
    margin = round_ratio(F.col("gross_profit") * F.lit(100), net, 3)
    return split.withColumn("gross_margin_pct", margin).drop("_sign", "_signed_q")


def _add(df: DataFrame, *names: str) -> DataFrame:
    return with_measures(df).select(*df.columns, *names)


def add_completeness(df: DataFrame) -> DataFrame:
    return _add(df, "has_customer", "has_store", "has_sku", "has_list_price", "has_cost")


def add_prices(df: DataFrame) -> DataFrame:
    return _add(df, "list_price", "unit_price", "unit_cost")


def add_quantity(df: DataFrame) -> DataFrame:
    return _add(df, "quantity", "line_value")


def add_signed_units(df: DataFrame) -> DataFrame:
    return _add(df, "net_units")


def add_signed_revenue(df: DataFrame) -> DataFrame:
    return _add(df, "net_revenue", "gross_revenue")


def add_return_measures(df: DataFrame) -> DataFrame:
    return _add(df, "return_units", "return_value")


def add_discount(df: DataFrame) -> DataFrame:
    return _add(df, "discount")


def add_surcharge(df: DataFrame) -> DataFrame:
    return _add(df, "surcharge")


def add_cogs(df: DataFrame) -> DataFrame:
    return _add(df, "cogs")


def add_discount_split(df: DataFrame) -> DataFrame:
    return _add(df, "has_discount", "discounted_revenue", "undiscounted_revenue")


def add_margin(df: DataFrame) -> DataFrame:
    return _add(df, "gross_profit", "gross_margin_pct")


FACT_COLUMNS = (
    "line_id", "order_id", "movement", "order_date", "order_ts", "customer_id", "has_customer",
    "store", "has_store", "store_label", "sku", "has_sku", "list_price", "has_list_price",
    "unit_price", "unit_cost", "has_cost", "quantity", "line_value", "net_units", "net_revenue",
    "gross_revenue", "return_units", "return_value", "discount", "surcharge", "cogs",
    "has_discount", "discounted_revenue", "undiscounted_revenue", "gross_profit",
    "gross_margin_pct",
)


def sales_fact(staging: DataFrame) -> DataFrame:
    """Derive the sales fact from staging: every line kept, 32 columns, no shuffle.

    Province and category are not output; the product dimension carries the
    category.  Text is compared as stored.
    """
    return with_measures(staging).select(*FACT_COLUMNS)
