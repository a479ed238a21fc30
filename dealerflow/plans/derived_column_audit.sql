-- Stored calendar columns against values recomputed from the close date (UTC).
WITH e AS (
  SELECT YEAR, YEARMONTH, YEARQTR, INV_CLOSE_DATE,
         year(epoch_ms(INV_CLOSE_DATE)) AS y, strftime(epoch_ms(INV_CLOSE_DATE), '%Y%m') AS ym,
         quarter(epoch_ms(INV_CLOSE_DATE)) AS q
  FROM invoice_history
)
SELECT 'YEAR' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE YEAR IS DISTINCT FROM y) AS mismatched,
       count(*) FILTER (WHERE YEAR IS NULL AND INV_CLOSE_DATE IS NOT NULL) AS null_stored
FROM e
UNION ALL
SELECT 'YEARMONTH', count(*), count(*) FILTER (WHERE YEARMONTH IS DISTINCT FROM ym),
       count(*) FILTER (WHERE YEARMONTH IS NULL AND INV_CLOSE_DATE IS NOT NULL)
FROM e
UNION ALL
SELECT 'YEARQTR', count(*), count(*) FILTER (WHERE YEARQTR IS DISTINCT FROM q),
       count(*) FILTER (WHERE YEARQTR IS NULL AND INV_CLOSE_DATE IS NOT NULL)
FROM e
