"""Schemas of the staging table and the change feed."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(38, 4)

# The twelve staging columns bound by position from a workbook row, in order.
STAGING_COLUMNS = (
    "order_id",
    "order_ts_text",
    "customer_code",
    "store",
    "province",
    "sku",
    "category",
    "full_price",
    "price",
    "cost",
    "ordered_units",
    "returned_units",
)
TEXT_COLUMNS = STAGING_COLUMNS[:7]
MONEY_COLUMNS = ("full_price", "price", "cost")
UNIT_COLUMNS = ("ordered_units", "returned_units")

STAGING_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
    + [T.StructField(c, MONEY, True) for c in MONEY_COLUMNS]
    + [T.StructField(c, T.IntegerType(), True) for c in UNIT_COLUMNS]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("op", T.StringType(), False),
    ]
    + list(STAGING_SCHEMA.fields)
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("row_index", T.IntegerType(), False),
        T.StructField("cells", T.ArrayType(T.StringType(), True), False),
    ]
)

# Width of the text columns in the staging table.
MAX_TEXT_LENGTH = 200
