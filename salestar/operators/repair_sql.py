"""Cross-check SQL (DuckDB dialect) for repaired staging lines and for missing returns, used by the tests."""

from salestar.operators.fact_sql import SALES_FACT_SQL

REPAIR_STAGING_SQL = """
WITH o AS (
  SELECT order_id,
    CASE WHEN count(DISTINCT split_part(customer_code, '.', 1)) = 1 THEN min(split_part(customer_code, '.', 1)) END AS customer,
    CASE WHEN count(DISTINCT store) = 1 THEN min(store) END AS store,
    CASE WHEN count(DISTINCT province) = 1 THEN min(province) END AS province
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
), k AS (SELECT line_id, sku, CASE WHEN cost <> 0 THEN cost END AS known FROM order_lines WHERE sku IS NOT NULL),
c AS (
  SELECT line_id, COALESCE(
    last_value(known IGNORE NULLS) OVER (PARTITION BY sku ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    first_value(known IGNORE NULLS) OVER (PARTITION BY sku ORDER BY line_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS cost
  FROM k
)
SELECT l.line_id, l.order_id, l.order_ts_text, COALESCE(l.customer_code, o.customer) AS customer_code, COALESCE(l.store, o.store) AS store,
  COALESCE(l.province, o.province) AS province, l.sku, l.category, l.full_price, l.price,
  COALESCE(CASE WHEN l.cost <> 0 THEN l.cost END, c.cost, l.cost) AS cost, l.ordered_units, l.returned_units,
  list_filter([CASE WHEN COALESCE(l.cost, 0) = 0 AND c.cost IS NOT NULL THEN 'cost' END,
    CASE WHEN l.customer_code IS NULL AND o.customer IS NOT NULL THEN 'customer_code' END,
    CASE WHEN l.province IS NULL AND o.province IS NOT NULL THEN 'province' END,
    CASE WHEN l.store IS NULL AND o.store IS NOT NULL THEN 'store' END], lambda x: x IS NOT NULL) AS filled_columns
FROM order_lines l LEFT JOIN o ON o.order_id = l.order_id LEFT JOIN c ON c.line_id = l.line_id"""

MISSING_RETURNS_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
stock AS (
  SELECT order_id, sku, greatest(COALESCE(sum(quantity) FILTER (movement = 'sale'), 0) - COALESCE(sum(return_units) FILTER (movement = 'return'), 0), 0) AS units
  FROM f GROUP BY 1, 2
), wanted AS (
  SELECT s.slip_id, s.returned_at, s.units, l.*, stock.units AS stock,
    COALESCE(sum(s.units) OVER (PARTITION BY l.order_id, l.sku ORDER BY s.slip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM return_slips s JOIN f ON f.line_id = s.sale_line_id AND f.movement = 'sale' JOIN order_lines l ON l.line_id = f.line_id
    JOIN stock ON stock.order_id = l.order_id AND stock.sku = l.sku
  WHERE s.units > 0 AND NOT EXISTS (SELECT 1 FROM f r WHERE r.line_id = s.return_line_id AND r.movement = 'return')
)
SELECT slip_id, (SELECT max(line_id) FROM order_lines) + row_number() OVER (ORDER BY slip_id) AS line_id, order_id,
  strftime(returned_at, '%Y-%m-%d %H:%M:%S') AS order_ts_text, customer_code, store, province, sku, category, full_price, price, cost,
  0 AS ordered_units, CAST(-least(units, stock - before) AS INTEGER) AS returned_units
FROM wanted WHERE before < stock"""
