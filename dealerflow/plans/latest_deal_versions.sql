-- Version last received per cleaned deal key, with the number of versions sent.
WITH k AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE, nullif(upper(trim(DEAL_NUMBER)), '') AS DEAL_NUMBER,
         nullif(upper(trim(VIN)), '') AS VIN, src_file, src_line, file_ts, DEAL_STATUS, PURCHASE_ORDER_DATE
  FROM vehicle_sales_feed
), r AS (
  SELECT *,
         row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN ORDER BY file_ts DESC, src_file DESC, src_line DESC) AS rn,
         count(*) OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN) AS versions
  FROM k
)
SELECT DLR_CODE, DEAL_NUMBER, VIN, src_file, src_line, DEAL_STATUS, PURCHASE_ORDER_DATE, versions
FROM r
WHERE rn = 1
