"""Cross-check SQL (DuckDB dialect) for the final state of the feed streams, over the view line_feed."""

from salestar.operators.fact_sql import SALES_FACT_SQL

_STAGING = ("line_id, order_id, order_ts_text, customer_code, store, province, sku, category, "
            "full_price, price, cost, ordered_units, returned_units")

_FEED_FACT = SALES_FACT_SQL.replace("FROM order_lines", "FROM feed_images")
_FEED_FACT_WITH_CHANGE = _FEED_FACT.replace("SELECT\n  line_id,", "SELECT\n  line_id, feed_id, arrived_at, op,", 1)

STREAM_SALES_FACT_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC, feed_id DESC) AS pos
                 FROM line_feed) WHERE pos = 1
), feed_images AS (SELECT {_STAGING} FROM latest WHERE op = 'upsert'),
f AS ({_FEED_FACT})
SELECT f.*, l.feed_id FROM f JOIN latest l ON l.line_id = f.line_id"""

STREAM_DAILY_STORE_REVENUE_SQL = f"""
WITH feed_images AS (SELECT * FROM line_feed),
f AS ({_FEED_FACT_WITH_CHANGE}),
on_time AS (
  SELECT * FROM f WHERE order_date IS NOT NULL AND arrived_at < CAST(order_date + 3 AS TIMESTAMP)
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC, feed_id DESC) AS pos
                 FROM on_time) WHERE pos = 1
)
SELECT order_date, store_label, count(*) AS lines, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
  CAST(sum(return_value) AS DECIMAL(38,4)) AS return_value
FROM latest WHERE op = 'upsert' GROUP BY 1, 2"""

STREAM_DEDUP_FEED_SQL = f"""
WITH w AS (
  SELECT feed_id, line_id, arrived_at, op,
    lag(op) OVER (PARTITION BY line_id ORDER BY arrived_at, feed_id) AS prev_op,
    lag(row({_STAGING.replace("line_id, ", "")})) OVER (PARTITION BY line_id ORDER BY arrived_at, feed_id) AS prev_vals,
    row({_STAGING.replace("line_id, ", "")}) AS vals,
    row_number() OVER (PARTITION BY line_id ORDER BY arrived_at, feed_id) AS pos
  FROM line_feed
)
SELECT feed_id, line_id, arrived_at, op FROM w
WHERE pos = 1 OR prev_op IS DISTINCT FROM op OR prev_vals IS DISTINCT FROM vals"""

STREAM_CUSTOMER_FIRST_PURCHASE_SQL = f"""
WITH feed_images AS (SELECT * FROM line_feed),
f AS ({_FEED_FACT_WITH_CHANGE})
SELECT customer_id, min(order_date) AS first_sale_date, min(arrived_at) AS first_arrived_at, count(*) AS changes
FROM f WHERE op = 'upsert' AND movement = 'sale' AND has_customer AND order_date IS NOT NULL
GROUP BY customer_id"""
