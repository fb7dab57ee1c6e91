"""Cross-check SQL (DuckDB dialect) for the sales fact, used to test `fact.sales_fact`.

Written over a view `order_lines` with the staging columns.  Exact ratios use
integer arithmetic on unscaled decimals, the same rule as the Spark code states.
"""

SALES_FACT_SQL = """
WITH base AS (
  SELECT *,
    CASE WHEN ordered_units > 0 AND returned_units = 0 THEN 'sale'
         WHEN ordered_units = 0 AND returned_units < 0 THEN 'return'
         ELSE 'review' END AS movement,
    CASE WHEN ordered_units > 0 AND returned_units = 0 THEN 1
         WHEN ordered_units = 0 AND returned_units < 0 THEN -1 END AS sgn,
    CAST(ordered_units - returned_units AS INTEGER) AS quantity,
    CAST(CASE WHEN full_price IS NULL OR full_price = 0 THEN price ELSE full_price END AS DECIMAL(18,4)) AS list_price,
    CAST(price AS DECIMAL(18,4)) AS unit_price,
    CAST(COALESCE(cost, 0) AS DECIMAL(18,4)) AS unit_cost
  FROM order_lines
), m AS (
  SELECT *,
    CAST(sgn * quantity * unit_price AS DECIMAL(38,4)) AS net_revenue,
    CAST(sgn * quantity * unit_cost AS DECIMAL(38,4)) AS cogs,
    CAST(CASE WHEN sgn IS NOT NULL AND list_price > unit_price THEN sgn * quantity * (list_price - unit_price)
              WHEN sgn IS NOT NULL AND list_price <= unit_price THEN 0 END AS DECIMAL(38,4)) AS discount,
    CAST(CASE WHEN sgn IS NOT NULL AND unit_price > list_price THEN sgn * quantity * (unit_price - list_price)
              WHEN sgn IS NOT NULL AND unit_price <= list_price THEN 0 END AS DECIMAL(38,4)) AS surcharge
  FROM base
), p AS (
  SELECT *, CAST(net_revenue - cogs AS DECIMAL(38,4)) AS gross_profit,
    CAST(CAST(net_revenue - cogs AS DECIMAL(38,4)) * 10000 AS HUGEINT) * 100 AS num_units,
    CAST(net_revenue * 10000 AS HUGEINT) AS den_units
  FROM m
)
SELECT
  line_id,
  order_id,
  movement,
  CASE WHEN regexp_full_match(substr(order_ts_text, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(substr(order_ts_text, 1, 10) AS DATE) END AS order_date,
  CASE WHEN regexp_full_match(substr(order_ts_text, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(substr(order_ts_text, 1, 19) AS TIMESTAMP)
       WHEN regexp_full_match(order_ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(TRY_CAST(order_ts_text AS DATE) AS TIMESTAMP) END AS order_ts,
  COALESCE(CASE WHEN customer_code IS NOT NULL THEN split_part(customer_code, '.', 1) END, 'unknown') AS customer_id,
  customer_code IS NOT NULL AS has_customer,
  store,
  store IS NOT NULL AS has_store,
  store || ' - ' || province AS store_label,
  sku,
  sku IS NOT NULL AS has_sku,
  list_price,
  COALESCE(full_price <> 0, false) AS has_list_price,
  unit_price,
  unit_cost,
  COALESCE(cost <> 0, false) AS has_cost,
  quantity,
  CAST(quantity * price AS DECIMAL(38,4)) AS line_value,
  CAST(sgn * quantity AS INTEGER) AS net_units,
  net_revenue,
  CAST(sgn * quantity * list_price AS DECIMAL(38,4)) AS gross_revenue,
  CAST(CASE WHEN sgn = 1 THEN 0 WHEN sgn = -1 THEN quantity END AS INTEGER) AS return_units,
  CAST(CASE WHEN sgn = 1 THEN 0 WHEN sgn = -1 THEN quantity * unit_price END AS DECIMAL(38,4)) AS return_value,
  discount,
  surcharge,
  cogs,
  COALESCE(discount <> 0, false) AS has_discount,
  CAST(CASE WHEN discount <> 0 THEN net_revenue ELSE 0 END AS DECIMAL(38,4)) AS discounted_revenue,
  CAST(CASE WHEN discount = 0 THEN net_revenue ELSE 0 END AS DECIMAL(38,4)) AS undiscounted_revenue,
  gross_profit,
  CASE WHEN den_units <> 0 THEN
    CAST(CAST(sign(num_units) * sign(den_units) * ((2 * abs(num_units) * 1000 + abs(den_units)) // (2 * abs(den_units))) AS DECIMAL(38,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(38,3))
  END AS gross_margin_pct
FROM p
"""


def fact_columns_sql(*columns: str) -> str:
    """SQL selecting line_id and some fact columns from the SQL fact."""
    cols = ", ".join(("line_id",) + columns)
    return f"WITH sales_fact AS ({SALES_FACT_SQL}) SELECT {cols} FROM sales_fact"
