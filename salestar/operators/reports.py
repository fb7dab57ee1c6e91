"""Reports over the sales fact and the customer profile.

Every report aggregates map-side first.  Where a report needs an attribute from
a dimension (a SKU's category, a customer's cohort), the lines are first reduced
to the dimension's key and only those reduced rows are joined, so no join ever
reads the raw lines on a skewed key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.config import RETURN, REVIEW, SALE, UNKNOWN
from salestar.functions.numbers import round_ratio

AMOUNT = "decimal(38,4)"


def _sum(name: str, alias: str | None = None, cast: str = AMOUNT) -> Column:
    return F.sum(name).cast(cast).alias(alias or name)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def retention_cohorts(profile: DataFrame, horizons) -> DataFrame:
    """Customers per month of first purchase and how many were retained at each horizon."""
    return (
        profile.filter(F.col("first_date").isNotNull())
        .groupBy(F.trunc("first_date", "month").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[_count_if(F.col(f"retained_{n}")).alias(f"retained_{n}") for n in horizons],
        )
    )


def store_cohort_retention(profile: DataFrame, horizons) -> DataFrame:
    """As retention_cohorts, split by the store of the first purchase."""
    return (
        profile.filter(F.col("first_date").isNotNull())
        .groupBy("first_store_label", F.trunc("first_date", "month").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[_count_if(F.col(f"retained_{n}")).alias(f"retained_{n}") for n in horizons],
        )
    )


def store_year_sales(fact: DataFrame) -> DataFrame:
    """Lines and summed measures per (store_label, year of order_date)."""
    return fact.groupBy("store_label", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("net_units", cast="bigint"),
        _sum("net_revenue"),
        _sum("gross_revenue"),
        _sum("return_value"),
        _sum("discount"),
        _sum("cogs"),
        _sum("gross_profit"),
    )


def category_year_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and margin per (category, year); NULL SKUs fall under 'unknown'."""
    per_sku = fact.groupBy("sku", F.year("order_date").alias("order_year")).agg(
        _sum("net_units", cast="bigint"), _sum("net_revenue"), _sum("gross_profit")
    )
    with_category = per_sku.join(products.select("sku", "category"), "sku", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNKNOWN))
    )
    totals = with_category.groupBy("category", "order_year").agg(
        _sum("net_units", cast="bigint"), _sum("net_revenue"), _sum("gross_profit")
    )
    return totals.withColumn(
        "margin_pct", round_ratio(F.col("gross_profit") * F.lit(100), F.col("net_revenue"), 3)
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Monthly lines, distinct orders and customers, revenue, returns and discount."""
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct(F.when(F.col("has_customer"), F.col("customer_id"))).alias("customers"),
            _sum("net_revenue"),
            _sum("return_value"),
            _sum("discount"),
        )
    )


def return_rate(fact: DataFrame, key: str) -> DataFrame:
    """Returned against sold units per key, over sale and return lines only."""
    is_sale = F.col("movement") == F.lit(SALE)
    is_return = F.col("movement") == F.lit(RETURN)
    sold = F.coalesce(F.sum(F.when(is_sale, F.col("quantity"))), F.lit(0)).cast("bigint")
    returned = F.coalesce(F.sum(F.when(is_return, F.col("return_units"))), F.lit(0)).cast("bigint")
    return (
        fact.filter(is_sale | is_return)
        .groupBy(key)
        .agg(sold.alias("sold_units"), returned.alias("returned_units"))
        .withColumn(
            "return_rate",
            round_ratio(F.col("returned_units"), F.col("sold_units"), 4).cast("decimal(18,4)"),
        )
    )


def discount_by_store(fact: DataFrame) -> DataFrame:
    """Revenue with and without discount, and the discount given, per store label."""
    agg = fact.groupBy("store_label").agg(
        _count_if(F.col("has_discount")).alias("discounted_lines"),
        _sum("discounted_revenue"),
        _sum("undiscounted_revenue"),
        _sum("discount"),
        _sum("net_revenue"),
    )
    denominator = F.col("discounted_revenue") + F.col("undiscounted_revenue")
    return agg.withColumn(
        "discounted_share",
        round_ratio(F.col("discounted_revenue"), denominator, 4).cast("decimal(18,4)"),
    )


def repeated_line_groups(staging: DataFrame, columns) -> DataFrame:
    """Groups of two or more lines equal in every given column (NULL equal to NULL).

    Lines are first counted by a hash of the columns, so only those that may
    repeat are grouped by their values and have their ids collected.
    """
    hashed = staging.withColumn("_hash", F.xxhash64(*columns))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return (
        hashed.join(several, "_hash", "left_semi")
        .groupBy(*columns)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count(F.lit(1)).alias("line_count"),
            F.array_sort(F.collect_list("line_id")).alias("line_ids"),
        )
        .filter(F.col("line_count") >= 2)
        .select("first_line_id", "line_count", "line_ids")
    )


def repeated_line_count(staging: DataFrame, columns) -> DataFrame:
    """One row: lines that repeat an earlier line, each group counting line_count - 1."""
    groups = staging.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_lines"))


def data_quality_counts(fact: DataFrame) -> DataFrame:
    """One row of completeness and movement counts over the fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(F.col("movement") == F.lit(SALE)).alias("sale_lines"),
        _count_if(F.col("movement") == F.lit(RETURN)).alias("return_lines"),
        _count_if(F.col("movement") == F.lit(REVIEW)).alias("review_lines"),
        _count_if(~F.col("has_customer")).alias("no_customer"),
        _count_if(~F.col("has_store")).alias("no_store"),
        _count_if(~F.col("has_sku")).alias("no_sku"),
        _count_if(~F.col("has_list_price")).alias("no_list_price"),
        _count_if(~F.col("has_cost")).alias("no_cost"),
        _count_if(F.col("order_date").isNull()).alias("no_date"),
        _count_if(F.col("order_ts").isNull()).alias("no_time"),
    )


def one_row(*parts: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side without a join.

    Each part contributes its own columns; the union has one row per part and
    the final aggregate folds them into one row.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def shared_orders(fact: DataFrame, status: DataFrame) -> DataFrame:
    """Orders whose lines belong to two or more known customers, with the owning customer."""
    pairs = (
        fact.filter(F.col("has_customer") & F.col("order_id").isNotNull())
        .select("order_id", "customer_id")
        .distinct()
    )
    shared = (
        pairs.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customers"),
        )
        .filter(F.col("customer_count") >= 2)
    )
    owners = status.filter(F.col("order_id").isNotNull()).select(
        "order_id", F.col("customer_id").alias("owner")
    )
    return shared.join(owners, "order_id", "left")


def top_customers_by_revenue(profile: DataFrame, limit: int = 100) -> DataFrame:
    """The known customers with the highest total net revenue, ranked from 1.

    orderBy + limit plans as a per-partition top-k followed by one merge of at
    most `limit` rows per partition.
    """
    order = [F.col("total_net_revenue").desc(), F.col("customer_id").asc()]
    top = (
        profile.filter((F.col("customer_id") != F.lit(UNKNOWN)) & F.col("total_net_revenue").isNotNull())
        .select("customer_id", "total_net_revenue", "segment", "order_count")
        .orderBy(*order)
        .limit(limit)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "total_net_revenue", "segment", "order_count",
    )


def top_skus_by_margin_per_category(fact: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Per category, the SKUs with the most gross profit, ranked from 1."""
    per_sku = (
        fact.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(_sum("gross_profit"), _sum("net_revenue"))
        .filter(F.col("gross_profit").isNotNull())
    )
    ranked = per_sku.join(products.select("sku", "category"), "sku", "inner").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category").orderBy(F.col("gross_profit").desc(), F.col("sku").asc())
        ),
    )
    return ranked.filter(F.col("rank") <= limit).select(
        "category", F.col("rank").cast("int"), "sku", "gross_profit", "net_revenue"
    )


def repeat_purchase_by_year(events: DataFrame) -> DataFrame:
    """Known buyers per year, and those with two or more different orders that year."""
    per_customer = (
        events.filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "customer_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        per_customer.groupBy("order_year")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            _count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        )
        .withColumn(
            "repeat_rate",
            round_ratio(F.col("repeat_buyers"), F.col("buyers"), 4).cast("decimal(18,4)"),
        )
    )


# Gap buckets: label, lowest and highest day count (inclusive); the last is open.
GAP_BUCKETS = (
    ("0", 0, 0),
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
    ("366+", 366, None),
)


def gap_bucket(days: Column) -> Column:
    expr = None
    for label, low, high in GAP_BUCKETS:
        cond = days >= low if high is None else days.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Events and customers per gap bucket; all buckets appear, empty ones with 0."""
    counted = (
        gaps.filter(F.col("gap_days").isNotNull())
        .groupBy(gap_bucket(F.col("gap_days")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"))
    )
    spark = gaps.sparkSession
    labels = spark.createDataFrame([(b[0], i) for i, b in enumerate(GAP_BUCKETS)], "bucket string, pos int")
    return (
        F.broadcast(labels)
        .join(counted, "bucket", "left")
        .select(
            "bucket",
            F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        )
    )


def cohort_revenue_matrix(fact: DataFrame, first_last: DataFrame) -> DataFrame:
    """Net revenue of each first-purchase-year cohort in every calendar year."""
    per_customer_year = (
        fact.filter(F.col("has_customer") & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(_sum("net_revenue"))
    )
    cohorts = first_last.filter(F.col("first_date").isNotNull()).select(
        "customer_id", F.year("first_date").alias("cohort_year")
    )
    return (
        per_customer_year.join(cohorts, "customer_id", "inner")
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("customers"), _sum("net_revenue"))
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per non-NULL order: lines, movements, customers, dates and sums."""
    return (
        fact.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            _count_if(F.col("movement") == F.lit(SALE)).alias("sale_lines"),
            _count_if(F.col("movement") == F.lit(RETURN)).alias("return_lines"),
            F.count_distinct(F.when(F.col("has_customer"), F.col("customer_id"))).alias("customers"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            _sum("net_units", cast="bigint"),
            _sum("net_revenue"),
            _sum("discount"),
            F.max("has_discount").alias("has_discount"),
        )
    )


def quarantine_review_lines(staged_fact: DataFrame) -> DataFrame:
    """Lines to review (inconsistent units) or without a readable date, with their raw fields."""
    is_review = F.col("movement") == F.lit(REVIEW)
    is_undated = F.col("order_date").isNull()
    return staged_fact.filter(is_review | is_undated).select(
        "line_id",
        is_review.alias("is_review"),
        is_undated.alias("is_undated"),
        "order_ts_text",
        "ordered_units",
        "returned_units",
    )


def segment_counts(profile: DataFrame) -> DataFrame:
    return profile.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _count_if(F.col("is_active")).alias("active_customers"),
        _sum("total_net_revenue"),
        _sum("revenue_y0"),
    )


def price_outliers(fact: DataFrame, low: str = "0.5", high: str = "1.5") -> DataFrame:
    """Sale lines paid below low or above high times their SKU's median paid price.

    The median is the lower middle value, found from the number of lines per
    distinct price.  Prices and limits are compared as exact decimals.
    """
    sales = fact.filter(
        (F.col("movement") == F.lit(SALE)) & F.col("sku").isNotNull() & (F.col("unit_price") > 0)
    )
    prices = sales.groupBy("sku", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    below = F.sum("n").over(Window.partitionBy("sku").orderBy("unit_price"))
    total = F.sum("n").over(Window.partitionBy("sku"))
    medians = (
        prices.withColumns({"below": below, "total": total})
        .filter(2 * F.col("below") >= F.col("total"))
        .groupBy("sku")
        .agg(F.min("unit_price").cast("decimal(18,4)").alias("sku_median"))
    )
    joined = sales.select("line_id", "sku", "unit_price").join(medians, "sku")
    far = (F.col("unit_price") < F.col("sku_median") * F.lit(Decimal(low))) | (
        F.col("unit_price") > F.col("sku_median") * F.lit(Decimal(high))
    )
    return joined.filter(far).select(
        "line_id",
        "sku",
        "unit_price",
        "sku_median",
        round_ratio(F.col("unit_price"), F.col("sku_median"), 4).cast("decimal(18,4)").alias("ratio"),
    )


def segment_by_first_store(profile: DataFrame) -> DataFrame:
    """Known customers and their net revenue per store of first purchase and lifecycle segment.

    Shows which points of sale bring customers who come back (recurring,
    reactivated) and which bring customers who are lost.  profile holds the
    known customers with their first_store_label; a first line without a store
    label counts under a NULL label.
    """
    return profile.groupBy("first_store_label", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _sum("total_net_revenue"),
    )
