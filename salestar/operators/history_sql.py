"""Cross-check SQL (DuckDB dialect) for the line history and the restatements, used by the tests."""

from salestar.operators.fact_sql import SALES_FACT_SQL
from salestar.schema import STAGING_COLUMNS

_COLUMNS = ", ".join(STAGING_COLUMNS)

LINE_HISTORY_SQL = f"""
WITH changes AS (
  SELECT * FROM line_feed
  QUALIFY row_number() OVER (PARTITION BY line_id, arrived_at ORDER BY feed_id DESC) = 1
), events AS (
  SELECT line_id, {_COLUMNS}, NULL::TIMESTAMP AS moment, ROW({_COLUMNS}) AS state FROM order_lines
  UNION ALL
  SELECT line_id, {_COLUMNS}, arrived_at, CASE WHEN op = 'upsert' THEN ROW({_COLUMNS}) END FROM changes
), effective AS (
  SELECT * FROM events
  QUALIFY moment IS NULL OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY line_id ORDER BY moment NULLS FIRST)
), spans AS (
  SELECT *, lead(moment) OVER (PARTITION BY line_id ORDER BY moment NULLS FIRST) AS valid_to FROM effective
)
SELECT line_id, {_COLUMNS}, moment AS valid_from, valid_to FROM spans WHERE state IS NOT NULL"""

MONTH_RESTATEMENTS_SQL = f"""
WITH history AS ({LINE_HISTORY_SQL}),
numbered AS (SELECT row_number() OVER () AS version, * FROM history),
measured AS ({SALES_FACT_SQL.replace("FROM order_lines", "FROM (SELECT * REPLACE (version AS line_id) FROM numbered)")}),
v AS (
  SELECT CAST(date_trunc('month', m.order_date) AS DATE) AS sales_month, COALESCE(m.net_revenue, 0) AS revenue,
    CAST(date_trunc('month', n.valid_from) AS DATE) AS begun, CAST(date_trunc('month', n.valid_to) AS DATE) AS ended
  FROM numbered n JOIN measured m ON m.line_id = n.version
), months AS (
  SELECT sales_month, begun AS change_month FROM v WHERE begun IS NOT NULL
  UNION SELECT sales_month, ended FROM v WHERE ended IS NOT NULL
)
SELECT m.sales_month, m.change_month,
  CAST(COALESCE(sum(v.revenue) FILTER (v.begun = m.change_month), 0) AS DECIMAL(38,4)) AS revenue_added,
  CAST(COALESCE(sum(v.revenue) FILTER (v.ended = m.change_month), 0) AS DECIMAL(38,4)) AS revenue_removed,
  CAST(COALESCE(sum(v.revenue) FILTER ((v.begun IS NULL OR v.begun <= m.change_month) AND (v.ended IS NULL OR v.ended > m.change_month)), 0) AS DECIMAL(38,4)) AS revenue_after
FROM months m JOIN v ON v.sales_month IS NOT DISTINCT FROM m.sales_month
GROUP BY 1, 2"""
