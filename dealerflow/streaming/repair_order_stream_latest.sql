-- Final maintained table: the version last received of each repair order, with its version count.
WITH k AS (
  SELECT nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE, nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER,
         src_file, src_line, file_ts, RO_CLOSE_DATE, TOTAL_REPAIR_ORDER_PRICE
  FROM repair_order_feed
), r AS (
  SELECT *, row_number() OVER (PARTITION BY DEALER_CODE, RO_NUMBER ORDER BY file_ts DESC, src_file DESC, src_line DESC) AS pick,
         count(*) OVER (PARTITION BY DEALER_CODE, RO_NUMBER) AS versions
  FROM k WHERE DEALER_CODE IS NOT NULL AND RO_NUMBER IS NOT NULL
)
SELECT DEALER_CODE, RO_NUMBER, src_file, src_line, RO_CLOSE_DATE, TOTAL_REPAIR_ORDER_PRICE, versions FROM r WHERE pick = 1
