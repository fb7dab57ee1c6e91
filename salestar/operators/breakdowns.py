"""Sales by several dimensions with all subtotals, and what moved revenue from one year to the next."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.config import UNKNOWN
from salestar.functions.numbers import round_ratio

AMOUNT = "decimal(38,4)"
CUBE_DIMENSIONS = ("order_year", "province", "category", "segment")
CUBE_SUMS = ("net_revenue", "return_value", "gross_profit")


def sales_details(lines: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines with the cube's dimensions, their order and customer, and the measures to sum.

    lines has the measures of the fact and the province.
    """
    keys = ("order_id", "customer_id", "has_customer")
    placed = lines.select(F.year("order_date").alias("order_year"), "province", "sku", *keys, *CUBE_SUMS)
    joined = placed.join(products.select("sku", "category"), "sku", "left").join(segments.select("customer_id", "segment"), "customer_id", "left")
    return joined.withColumn("category", F.coalesce("category", F.lit(UNKNOWN))).select(*CUBE_DIMENSIONS, *keys, *CUBE_SUMS)


def _sort_orders(dims: tuple[str, ...]) -> dict[tuple[str, ...], list[tuple[str, ...]]]:
    """A few orders of dims, each with those of its beginnings that it stands for; together these are all subsets."""
    beginnings = lambda order: {frozenset(order[:k]): order[:k] for k in range(len(dims) + 1)}
    missing = {frozenset(chosen) for k in range(len(dims) + 1) for chosen in combinations(dims, k)}
    found = {}
    while missing:
        best = max(permutations(dims), key=lambda order: len(missing & beginnings(order).keys()))
        found[best] = [begin for subset, begin in beginnings(best).items() if subset in missing]
        missing -= beginnings(best).keys()
    return found


def _distinct_counts(rows: DataFrame, key: str, name: str, within: tuple[str, ...]) -> DataFrame:
    """Per combination of the cube's dimensions, numbers that add up to distinct keys: one column per subset of `within`.

    A key counts once for each combination of values of a subset, in the first of
    its rows that has these values.  The rows are sorted a few times within each
    key, and never copied for each subset.
    """
    rows, firsts = rows.select(*CUBE_DIMENSIONS, key).distinct(), []
    for n, (order, subsets) in enumerate(_sort_orders(within).items()):
        before = f"before_{n}"
        rows = rows.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy(key).orderBy(*order)))
        for subset in subsets:
            same = reduce(Column.__and__, (F.col(d).eqNullSafe(F.col(f"{before}.{d}")) for d in subset), F.col(before).isNotNull())
            firsts.append(F.count_if(~same).alias(_count_column(name, subset)))
    return rows.groupBy(*CUBE_DIMENSIONS).agg(*firsts)


def _count_column(name: str, subset: Iterable[str]) -> str:
    return "_".join([name, *sorted(subset)])


def sales_cube(details: DataFrame) -> DataFrame:
    """Lines, orders, customers and sums for every combination of values of each subset of the dimensions.

    grouped_by names the subset's dimensions; those outside it are NULL.  All
    figures are first formed per combination of all dimensions, of which there are
    few, and then added up.  Distinct orders and customers don't add up, so each
    subset has its own counts of them.  A customer has one segment, which so
    makes no difference to where the customer is counted first.
    """
    dims = CUBE_DIMENSIONS
    customer_dims = tuple(d for d in dims if d != "segment")
    figures = [
        details.groupBy(*dims).agg(F.count(F.lit(1)).alias("lines"), *[F.sum(c).cast(AMOUNT).alias(c) for c in CUBE_SUMS]),
        _distinct_counts(details.filter(F.col("order_id").isNotNull()), "order_id", "orders", dims),
        _distinct_counts(details.filter("has_customer"), "customer_id", "customers", customer_dims),
    ]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    added = [c for c in parts.columns if c not in dims]
    cube = parts.cube(*dims).agg(F.grouping_id().alias("level"), *[F.sum(c).alias(c) for c in added])
    subsets = [[d for k, d in enumerate(dims) if not level & 8 >> k] for level in range(16)]
    at_level = lambda values: F.element_at(F.array(*values), (F.col("level") + 1).cast("int"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    return cube.select(
        at_level([F.lit(",".join(s)) for s in subsets]).alias("grouped_by"),
        *dims,
        count(F.col("lines")).alias("lines"),
        count(at_level([F.col(_count_column("orders", s)) for s in subsets])).alias("orders"),
        count(at_level([F.col(_count_column("customers", set(s) & set(customer_dims))) for s in subsets])).alias("customers"),
        *[F.col(c).cast(AMOUNT).alias(c) for c in CUBE_SUMS],
    )


def revenue_bridge(fact: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Per category, net revenue in `year` and the year before, and the effects that explain the change.

    A product sold in both years changes revenue by its volume (at the old
    revenue per unit), its list price (at the new units) and, for the rest, its
    discounts.  Other products count as a change of range.
    """
    sold = fact.filter(F.year("order_date").isin(year, year - 1) & F.col("net_revenue").isNotNull())
    each = {
        f"{short}{k}": F.sum(F.when(F.year("order_date") == year - 1 + k, F.col(column)).otherwise(0)).cast(AMOUNT)
        for short, column in (("u", "net_units"), ("g", "gross_revenue"), ("r", "net_revenue"))
        for k in (0, 1)
    }
    per_sku = sold.groupBy("sku").agg(*[v.alias(k) for k, v in each.items()])
    u0, u1, g0, g1, r0, r1 = (F.col(c) for c in ("u0", "u1", "g0", "g1", "r0", "r1"))
    both, none = (u0 > 0) & (u1 > 0), F.lit(0).cast(AMOUNT)
    effects = per_sku.withColumns(
        {
            "range_effect": F.when(both, none).otherwise(r1 - r0),
            "volume_effect": F.when(both, round_ratio((u1 - u0) * r0, u0, 4)).otherwise(none),
            "list_price_effect": F.when(both, round_ratio(g1 * u0 - u1 * g0, u0, 4)).otherwise(none),
        }
    )
    rest = r1 - r0 - F.col("volume_effect") - F.col("list_price_effect")
    effects = effects.withColumn("discount_effect", F.when(both, rest).otherwise(none)).withColumnsRenamed({"r0": "revenue_before", "r1": "revenue_after"})
    names = ("revenue_before", "revenue_after", "range_effect", "volume_effect", "list_price_effect", "discount_effect")
    category = F.coalesce("category", F.lit(UNKNOWN)).alias("category")
    return effects.join(products.select("sku", "category"), "sku", "left").groupBy(category).agg(*[F.sum(c).cast(AMOUNT).alias(c) for c in names])
