-- Per typed invoice column: blank values, values that do not parse, and values that do.
WITH p AS (
  SELECT 'INV_OPEN_DATE' AS column_name, INV_OPEN_DATE AS v, try_strptime(upper(trim(INV_OPEN_DATE)), '%d-%b-%Y') IS NOT NULL AS ok FROM invoice_feed
  UNION ALL SELECT 'INV_CLOSE_DATE' AS column_name, INV_CLOSE_DATE AS v, try_strptime(upper(trim(INV_CLOSE_DATE)), '%d-%b-%Y') IS NOT NULL AS ok FROM invoice_feed
  UNION ALL SELECT 'ITM_LINE_NUM', ITM_LINE_NUM, regexp_full_match(trim(ITM_LINE_NUM), '-?[0-9]+') FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_COST', INV_TOTAL_COST, regexp_full_match(trim(INV_TOTAL_COST), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_PRICE', INV_TOTAL_PRICE, regexp_full_match(trim(INV_TOTAL_PRICE), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_TAX', INV_TOTAL_TAX, regexp_full_match(trim(INV_TOTAL_TAX), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_MISC', INV_TOTAL_MISC, regexp_full_match(trim(INV_TOTAL_MISC), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_QTY', ITM_QTY, regexp_full_match(trim(ITM_QTY), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_CORE_QTY', ITM_CORE_QTY, regexp_full_match(trim(ITM_CORE_QTY), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_COST', ITM_UNIT_COST, regexp_full_match(trim(ITM_UNIT_COST), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_PRICE', ITM_UNIT_PRICE, regexp_full_match(trim(ITM_UNIT_PRICE), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_CORE_COST', ITM_UNIT_CORE_COST, regexp_full_match(trim(ITM_UNIT_CORE_COST), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_CORE_PRICE', ITM_UNIT_CORE_PRICE, regexp_full_match(trim(ITM_UNIT_CORE_PRICE), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_NET_COST', ITM_NET_COST, regexp_full_match(trim(ITM_NET_COST), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
  UNION ALL SELECT 'ITM_NET_PRICE', ITM_NET_PRICE, regexp_full_match(trim(ITM_NET_PRICE), '-?[0-9]+(\.[0-9]+)?') FROM invoice_feed
), g AS (
  SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS nulls,
         count(*) FILTER (WHERE NOT (v IS NULL OR trim(v) = '') AND NOT coalesce(ok, false)) AS bad
  FROM p GROUP BY column_name
)
SELECT column_name, rows, nulls, bad, rows - nulls - bad AS good FROM g
