"""Cross-check SQL (DuckDB dialect) for the loading jobs whose result SQL can state.

Over the views sheet_rows, order_lines and line_feed.
"""

from salestar.sources.cells import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

NORMALIZE_MISSING_SQL = f"""
SELECT file_name, row_index,
  list_transform(cells, lambda x: CASE WHEN x IN ({_TOKENS}) THEN NULL ELSE x END) AS cells
FROM sheet_rows WHERE row_index > 0"""

ASSIGN_LINE_IDS_SQL = """
SELECT file_name, row_index,
  CAST(row_number() OVER (ORDER BY file_name, row_index) AS BIGINT) AS line_id
FROM sheet_rows WHERE row_index > 0"""

_STAGING = ("line_id, order_id, order_ts_text, customer_code, store, province, sku, category, "
            "full_price, price, cost, ordered_units, returned_units")

MERGE_LINE_FEED_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC, feed_id DESC) AS pos
  FROM line_feed
), latest AS (SELECT * FROM ranked WHERE pos = 1)
SELECT {_STAGING} FROM order_lines WHERE line_id NOT IN (SELECT line_id FROM latest)
UNION ALL
SELECT {_STAGING} FROM latest WHERE op = 'upsert'"""

EXPORT_STAGING_SQL = f"SELECT {_STAGING} FROM order_lines"

READ_WORKBOOKS_SQL = "SELECT file_name, row_index, cells FROM sheet_rows"

COERCE_TIMESTAMP_SQL = f"""
WITH c AS (
  SELECT file_name, row_index, CASE WHEN len(cells) >= 2 THEN cells[2] END AS raw
  FROM sheet_rows WHERE row_index > 0
), n AS (
  SELECT file_name, row_index, CASE WHEN raw IN ({_TOKENS}) THEN NULL ELSE trim(raw) END AS s FROM c
), t AS (
  SELECT file_name, row_index, CASE
    WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
      THEN try_strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_full_match(s, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(s, '%d/%m/%Y %H:%M')
    WHEN regexp_full_match(s, '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(s AS DOUBLE) < 2958466
      THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(s AS DECIMAL(38,18)) * 86400) AS BIGINT))
  END AS ts FROM n
)
SELECT file_name, row_index, strftime(ts, '%Y-%m-%d %H:%M:%S') AS order_ts_text FROM t"""


def _conform_sql() -> str:
    """Typed columns and first bad column of every data row, by the loader's rules."""
    text = ("order_id", "customer_code", "store", "province", "sku", "category")
    money = ("full_price", "price", "cost")
    units = ("ordered_units", "returned_units")
    order = ("order_id", "order_ts_text", "customer_code", "store", "province", "sku", "category",
             "full_price", "price", "cost", "ordered_units", "returned_units")
    raw = ",\n    ".join(
        f"CASE WHEN cells[{i}] IN ({_TOKENS}) THEN NULL ELSE cells[{i}] END AS r_{name}"
        for i, name in enumerate(order, start=1)
    )
    typed, bad = [], []
    for name in order:
        r = f"r_{name}"
        if name in text:
            source = r
            if name == "customer_code":
                dec = f"CAST(TRY_CAST({r} AS DECIMAL(38,10)) AS VARCHAR)"
                plain = f"regexp_replace(regexp_replace({dec}, '0+$', ''), '\\.$', '')"
                source = f"(CASE WHEN regexp_full_match({r}, '-?[0-9]+(\\.[0-9]+)?[eE][+-]?[0-9]+') THEN {plain} ELSE {r} END)"
            typed.append(f"CASE WHEN length({source}) <= 200 THEN {source} END AS v_{name}")
            bad.append(f"({r} IS NOT NULL AND ({source} IS NULL OR length({source}) > 200)) AS b_{name}")
        elif name in money:
            value = (f"round(TRY_CAST(regexp_extract({r}, '^(-?[0-9]+(\\.[0-9]{{1,5}})?)', 1) AS DECIMAL(38,5)), 4)")
            ok = f"(regexp_full_match({r}, '-?[0-9]+(\\.[0-9]+)?') AND abs({value}) < 100000000000000)"
            typed.append(f"CASE WHEN {ok} THEN CAST({value} AS DECIMAL(18,4)) END AS v_{name}")
            bad.append(f"({r} IS NOT NULL AND NOT coalesce({ok}, false)) AS b_{name}")
        elif name in units:
            value = f"round(TRY_CAST(regexp_extract({r}, '^(-?[0-9]+(\\.[0-9])?)', 1) AS DECIMAL(38,1)), 0)"
            ok = f"(regexp_full_match({r}, '-?[0-9]+(\\.[0-9]+)?') AND {value} >= -2147483648 AND {value} < 2147483648)"
            typed.append(f"CASE WHEN {ok} THEN CAST({value} AS INTEGER) END AS v_{name}")
            bad.append(f"({r} IS NOT NULL AND NOT coalesce({ok}, false)) AS b_{name}")
        else:
            typed.append(f"c.order_ts_text AS v_{name}")
            bad.append(f"false AS b_{name}")
    first_bad = "CASE " + " ".join(f"WHEN b_{n} THEN '{n}'" for n in order) + " END"
    outputs = ",\n  ".join(
        f"CASE WHEN w AND NOT b_{n} THEN v_{n} END AS {n}" for n in order
    )
    return f"""
WITH r AS (
  SELECT file_name, row_index, len(cells) = 12 AS w,
    {raw}
  FROM sheet_rows WHERE row_index > 0
), c AS ({COERCE_TIMESTAMP_SQL}),
t AS (
  SELECT r.*, {", ".join(typed)}, {", ".join(bad)}
  FROM r JOIN c ON c.file_name = r.file_name AND c.row_index = r.row_index
)
SELECT file_name, row_index,
  {outputs},
  CASE WHEN NOT w THEN 'width' ELSE {first_bad} END AS bad_column
FROM t"""


CONFORM_STAGING_SQL = _conform_sql()

VALIDATE_WORKBOOKS_SQL = f"""
WITH s AS ({CONFORM_STAGING_SQL}),
v AS (
  SELECT file_name, row_index,
    CASE WHEN bool_or(bad_column = 'width') OVER (PARTITION BY file_name) THEN 'width' ELSE bad_column END AS reason
  FROM s
)
SELECT file_name, row_index, reason FROM v WHERE reason IS NOT NULL"""

LOAD_REPORT_SQL = f"""
WITH s AS ({CONFORM_STAGING_SQL}),
v AS (
  SELECT file_name, row_index,
    CASE WHEN bool_or(bad_column = 'width') OVER (PARTITION BY file_name) THEN 'width' ELSE bad_column END AS reason
  FROM s
)
SELECT count(DISTINCT file_name) AS files_read, count(*) AS rows_read,
  count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
  count(DISTINCT CASE WHEN reason = 'width' THEN file_name END) AS files_rejected
FROM v"""

LOAD_WORKBOOKS_SQL = f"""
WITH s AS ({CONFORM_STAGING_SQL}),
v AS (
  SELECT *, CASE WHEN bool_or(bad_column = 'width') OVER (PARTITION BY file_name) THEN 'width' ELSE bad_column END AS reason
  FROM s
)
SELECT CAST(row_number() OVER (ORDER BY file_name, row_index) AS BIGINT) AS line_id,
  order_id, order_ts_text, customer_code, store, province, sku, category,
  full_price, price, cost, ordered_units, returned_units
FROM v WHERE reason IS NULL"""

LOAD_WORKBOOKS_INCREMENTAL_SQL = f"""
WITH s AS ({CONFORM_STAGING_SQL}),
v AS (
  SELECT *, CASE WHEN bool_or(bad_column = 'width') OVER (PARTITION BY file_name) THEN 'width' ELSE bad_column END AS reason
  FROM s
),
new_files AS (
  SELECT file_name FROM sheet_files
  WHERE modified_at > TIMESTAMP '2024-07-01 00:00:00'
    AND NOT starts_with(regexp_extract(file_name, '[^/]*$'), '~$')
)
SELECT CAST((SELECT coalesce(max(line_id), 0) FROM order_lines)
            + row_number() OVER (ORDER BY file_name, row_index) AS BIGINT) AS line_id,
  order_id, order_ts_text, customer_code, store, province, sku, category,
  full_price, price, cost, ordered_units, returned_units
FROM v WHERE reason IS NULL AND file_name IN (SELECT file_name FROM new_files)"""
