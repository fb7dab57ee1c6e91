"""Cross-check SQL (DuckDB dialect) for the reports, used by the tests.

Each constant is a full query over the views order_lines (and the CTEs of the
SQL fact and profile).  Exact ratios are integer arithmetic on unscaled
decimals, rounded once half away from zero.
"""

from salestar.operators.fact_sql import SALES_FACT_SQL


def _ratio(num: str, den: str, places: int) -> str:
    """Exact round(num / den, places) half away from zero; num and den are integers."""
    step = f"CAST(1e-{places} AS DECIMAL(38,{places}))" if places else "1"
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) * {10 ** places} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT)))) AS DECIMAL(38,0)) * {step} AS DECIMAL(38,{places})) END"
    )


def _money_units(expr: str) -> str:
    return f"CAST(({expr}) * 10000 AS HUGEINT)"


FACT = f"WITH sales_fact AS ({SALES_FACT_SQL})"

DIM_PRODUCT = """dim_product AS (
  SELECT sku, COALESCE(max(category), 'unknown') AS category, 1 AS product_count
  FROM order_lines WHERE sku IS NOT NULL GROUP BY sku
)"""



STORE_YEAR_SALES_SQL = FACT + """
SELECT store_label, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
  CAST(sum(net_units) AS BIGINT) AS net_units,
  CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue, CAST(sum(gross_revenue) AS DECIMAL(38,4)) AS gross_revenue,
  CAST(sum(return_value) AS DECIMAL(38,4)) AS return_value, CAST(sum(discount) AS DECIMAL(38,4)) AS discount,
  CAST(sum(cogs) AS DECIMAL(38,4)) AS cogs, CAST(sum(gross_profit) AS DECIMAL(38,4)) AS gross_profit
FROM sales_fact GROUP BY 1, 2"""

CATEGORY_YEAR_SALES_SQL = FACT + ", " + DIM_PRODUCT + f""",
t AS (
  SELECT COALESCE(p.category, 'unknown') AS category, CAST(year(f.order_date) AS INTEGER) AS order_year,
    CAST(sum(f.net_units) AS BIGINT) AS net_units,
    CAST(sum(f.net_revenue) AS DECIMAL(38,4)) AS net_revenue,
    CAST(sum(f.gross_profit) AS DECIMAL(38,4)) AS gross_profit
  FROM sales_fact f LEFT JOIN dim_product p ON p.sku = f.sku GROUP BY 1, 2
)
SELECT *, {_ratio(_money_units("gross_profit") + " * 100", _money_units("net_revenue"), 3)} AS margin_pct FROM t"""

MONTHLY_SALES_SQL = FACT + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
  count(DISTINCT order_id) AS orders,
  count(DISTINCT CASE WHEN has_customer THEN customer_id END) AS customers,
  CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
  CAST(sum(return_value) AS DECIMAL(38,4)) AS return_value,
  CAST(sum(discount) AS DECIMAL(38,4)) AS discount
FROM sales_fact WHERE order_date IS NOT NULL GROUP BY 1"""


def _return_rate_sql(key: str) -> str:
    return FACT + f""",
t AS (
  SELECT {key}, CAST(COALESCE(sum(CASE WHEN movement = 'sale' THEN quantity END), 0) AS BIGINT) AS sold_units,
    CAST(COALESCE(sum(CASE WHEN movement = 'return' THEN return_units END), 0) AS BIGINT) AS returned_units
  FROM sales_fact WHERE movement IN ('sale', 'return') GROUP BY 1
)
SELECT *, CAST({_ratio("returned_units", "sold_units", 4)} AS DECIMAL(18,4)) AS return_rate FROM t"""


RETURN_RATE_BY_STORE_SQL = _return_rate_sql("store_label")
RETURN_RATE_BY_SKU_SQL = _return_rate_sql("sku")

DISCOUNT_BY_STORE_SQL = FACT + f""",
t AS (
  SELECT store_label, count(CASE WHEN has_discount THEN 1 END) AS discounted_lines,
    CAST(sum(discounted_revenue) AS DECIMAL(38,4)) AS discounted_revenue,
    CAST(sum(undiscounted_revenue) AS DECIMAL(38,4)) AS undiscounted_revenue,
    CAST(sum(discount) AS DECIMAL(38,4)) AS discount,
    CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue
  FROM sales_fact GROUP BY 1
)
SELECT *, CAST({_ratio(_money_units("discounted_revenue"), _money_units("discounted_revenue + undiscounted_revenue"), 4)}
  AS DECIMAL(18,4)) AS discounted_share FROM t"""

_ALL_COLUMNS = ("order_id, order_ts_text, customer_code, store, province, sku, category, "
                "full_price, price, cost, ordered_units, returned_units")

REPEATED_LINES_SQL = f"""
SELECT min(line_id) AS first_line_id, count(*) AS line_count, list_sort(list(line_id)) AS line_ids
FROM order_lines GROUP BY {_ALL_COLUMNS} HAVING count(*) >= 2"""

DATA_QUALITY_REPORT_SQL = FACT + f""",
rep AS (SELECT sum(n - 1) AS repeated_lines FROM (SELECT count(*) AS n FROM order_lines GROUP BY {_ALL_COLUMNS}))
SELECT count(*) AS lines,
  count(CASE WHEN movement = 'sale' THEN 1 END) AS sale_lines,
  count(CASE WHEN movement = 'return' THEN 1 END) AS return_lines,
  count(CASE WHEN movement = 'review' THEN 1 END) AS review_lines,
  count(CASE WHEN NOT has_customer THEN 1 END) AS no_customer,
  count(CASE WHEN NOT has_store THEN 1 END) AS no_store,
  count(CASE WHEN NOT has_sku THEN 1 END) AS no_sku,
  count(CASE WHEN NOT has_list_price THEN 1 END) AS no_list_price,
  count(CASE WHEN NOT has_cost THEN 1 END) AS no_cost,
  count(CASE WHEN order_date IS NULL THEN 1 END) AS no_date,
  count(CASE WHEN order_ts IS NULL THEN 1 END) AS no_time,
  CAST((SELECT repeated_lines FROM rep) AS BIGINT) AS repeated_lines
FROM sales_fact"""

QUARANTINE_REVIEW_LINES_SQL = FACT + """
SELECT f.line_id, f.movement = 'review' AS is_review, f.order_date IS NULL AS is_undated,
  o.order_ts_text, o.ordered_units, o.returned_units
FROM sales_fact f JOIN order_lines o ON o.line_id = f.line_id
WHERE f.movement = 'review' OR f.order_date IS NULL"""

SKU_CATEGORY_CONFLICTS_SQL = """
SELECT sku, count(DISTINCT category) AS category_count, list_sort(list(DISTINCT category)) AS categories,
  max(category) AS chosen
FROM order_lines WHERE sku IS NOT NULL AND category IS NOT NULL GROUP BY sku HAVING count(DISTINCT category) >= 2"""




TOP_SKUS_BY_MARGIN_PER_CATEGORY_SQL = FACT + ", " + DIM_PRODUCT + """,
per_sku AS (
  SELECT sku, CAST(sum(gross_profit) AS DECIMAL(38,4)) AS gross_profit,
    CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue
  FROM sales_fact WHERE sku IS NOT NULL GROUP BY sku
)
SELECT * FROM (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY s.gross_profit DESC, s.sku ASC) AS INTEGER) AS rank,
    s.sku, s.gross_profit, s.net_revenue
  FROM per_sku s JOIN dim_product p ON p.sku = s.sku WHERE s.gross_profit IS NOT NULL
) WHERE rank <= 10"""




ORDER_TOTALS_SQL = FACT + """
SELECT order_id, count(*) AS line_count,
  count(CASE WHEN movement = 'sale' THEN 1 END) AS sale_lines,
  count(CASE WHEN movement = 'return' THEN 1 END) AS return_lines,
  count(DISTINCT CASE WHEN has_customer THEN customer_id END) AS customers,
  min(order_date) AS first_date, max(order_date) AS last_date,
  CAST(sum(net_units) AS BIGINT) AS net_units,
  CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
  CAST(sum(discount) AS DECIMAL(38,4)) AS discount,
  bool_or(has_discount) AS has_discount
FROM sales_fact WHERE order_id IS NOT NULL GROUP BY order_id"""

DIM_STORE_SQL = """
SELECT DISTINCT store, province, store || ' - ' || province AS store_label, 1 AS store_count
FROM order_lines WHERE store IS NOT NULL"""

DIM_PRODUCT_SQL = f"WITH {DIM_PRODUCT} SELECT * FROM dim_product"






PARTITIONED_FACT_EXPORT_SQL = FACT + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
  count(*) AS line_count, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue
FROM sales_fact GROUP BY 1, 2"""

PRICE_OUTLIERS_SQL = FACT + f""",
s AS (SELECT line_id, sku, unit_price FROM sales_fact WHERE movement = 'sale' AND sku IS NOT NULL AND unit_price > 0),
ranked AS (SELECT sku, unit_price, row_number() OVER (PARTITION BY sku ORDER BY unit_price) AS pos,
             count(*) OVER (PARTITION BY sku) AS n FROM s),
medians AS (SELECT sku, unit_price AS sku_median FROM ranked WHERE pos = (n + 1) // 2)
SELECT s.line_id, s.sku, s.unit_price, CAST(m.sku_median AS DECIMAL(18,4)) AS sku_median,
  CAST({_ratio(_money_units("s.unit_price"), _money_units("m.sku_median"), 4)} AS DECIMAL(18,4)) AS ratio
FROM s JOIN medians m ON m.sku = s.sku
WHERE s.unit_price < m.sku_median * 0.5 OR s.unit_price > m.sku_median * 1.5"""


SHARED_ORDER_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE sales_fact AS ({SALES_FACT_SQL}),
p AS (SELECT DISTINCT order_id, customer_id FROM sales_fact WHERE has_customer AND order_id IS NOT NULL),
shared AS (SELECT order_id FROM p GROUP BY order_id HAVING count(*) >= 2),
e AS (
  SELECT a.customer_id AS x, b.customer_id AS y
  FROM p a JOIN p b ON a.order_id = b.order_id
  WHERE a.order_id IN (SELECT order_id FROM shared)
),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM reach r JOIN e ON e.x = r.y),
g AS (SELECT x AS customer_id, min(y) AS group_id FROM reach GROUP BY x)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""

STORE_NAME_VARIANTS_SQL = """
WITH s AS (SELECT store, count(*) AS n FROM order_lines WHERE store IS NOT NULL GROUP BY store)
SELECT lower(strip_accents(store)) AS folded_store, count(*) AS variant_count,
  list_sort(list(store)) AS variants, CAST(sum(n) AS BIGINT) AS lines
FROM s GROUP BY 1 HAVING count(*) >= 2"""

REVENUE_BRIDGE_SQL = FACT + ", " + DIM_PRODUCT + f""",
p AS (
  SELECT sku, COALESCE(sum(net_units) FILTER (y = 2023), 0) AS u0, COALESCE(sum(net_units) FILTER (y = 2024), 0) AS u1,
    COALESCE(sum(gross_revenue) FILTER (y = 2023), 0) AS g0, COALESCE(sum(gross_revenue) FILTER (y = 2024), 0) AS g1,
    COALESCE(sum(net_revenue) FILTER (y = 2023), 0) AS r0, COALESCE(sum(net_revenue) FILTER (y = 2024), 0) AS r1
  FROM (SELECT *, year(order_date) AS y FROM sales_fact WHERE net_revenue IS NOT NULL) WHERE y IN (2023, 2024) GROUP BY sku
), e AS (
  SELECT *, u0 > 0 AND u1 > 0 AS kept,
    {_ratio("(u1 - u0) * " + _money_units("r0"), "u0 * 10000", 4)} AS volume,
    {_ratio("(" + _money_units("g1") + " * u0 - u1 * " + _money_units("g0") + ")", "u0 * 10000", 4)} AS list_price
  FROM p
)
SELECT COALESCE(d.category, 'unknown') AS category, sum(r0) AS revenue_before, sum(r1) AS revenue_after,
  sum(CASE WHEN kept THEN 0 ELSE r1 - r0 END) AS range_effect, sum(CASE WHEN kept THEN volume ELSE 0 END) AS volume_effect,
  sum(CASE WHEN kept THEN list_price ELSE 0 END) AS list_price_effect,
  sum(CASE WHEN kept THEN r1 - r0 - volume - list_price ELSE 0 END) AS discount_effect
FROM e LEFT JOIN dim_product d ON d.sku = e.sku GROUP BY 1"""
