-- Purchase order date of each sales row's current version in the stored sales target.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
         nullif(upper(trim(DEAL_NUMBER)), '') AS DEAL_NUMBER, nullif(upper(trim(VIN)), '') AS VIN
  FROM vehicle_sales_feed
), h AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, PURCHASE_ORDER_DATE, DELETED_DATE,
         row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN
                            ORDER BY UPDATED_DATE DESC, PURCHASE_ORDER_DATE DESC, DELETED_DATE DESC NULLS LAST) AS rn
  FROM sales_history
)
SELECT f.src_file, f.src_line, f.DLR_CODE, f.DEAL_NUMBER, f.VIN,
       CASE WHEN h.DELETED_DATE IS NULL THEN h.PURCHASE_ORDER_DATE END AS PREV_PURCHASE_ORDER_DATE
FROM f
LEFT JOIN h ON h.rn = 1 AND f.DLR_CODE = h.DLR_CODE AND f.DEAL_NUMBER = h.DEAL_NUMBER AND f.VIN = h.VIN
