-- Least-squares line of labor price on billed hours per dealer, over operations with billed hours.
WITH f AS (
  SELECT nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE, nullif(upper(trim(OPERATIONS_CLOB)), '') AS clob
  FROM repair_order_feed
), ops AS (
  SELECT DEALER_CODE, string_split(unnest(string_split(clob, '|')), '~') AS o FROM f WHERE clob IS NOT NULL
), pts AS (
  SELECT DEALER_CODE, TRY_CAST(nullif(upper(trim(o[7])), '') AS DOUBLE) AS x,
         CAST(TRY_CAST(nullif(upper(trim(o[5])), '') AS DECIMAL(18,2)) AS DOUBLE) AS y
  FROM ops
)
SELECT DEALER_CODE, count(*) AS n, regr_slope(y, x) AS rate, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 AND regr_slope(y, x) IS NOT NULL THEN regr_r2(y, x) END AS r2
FROM pts
WHERE x > 0 AND y IS NOT NULL
GROUP BY DEALER_CODE
