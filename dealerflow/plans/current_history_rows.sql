-- Current row per invoice line key; soft-deleted keys drop out.
WITH ranked AS (
  SELECT *,
         count(*) OVER k AS versions,
         row_number() OVER (k ORDER BY UPDATED_DATE DESC, CREATED_DATE DESC, ITM_NET_PRICE DESC NULLS LAST) AS rn
  FROM invoice_history
  WINDOW k AS (PARTITION BY DLR_CODE, INV_NUMBER, INV_CLOSE_DATE, ITM_PART_NUMBER, TRANS_TYPE, ITM_LINE_NUM)
)
SELECT DLR_CODE, INV_NUMBER, INV_CLOSE_DATE, ITM_PART_NUMBER, TRANS_TYPE, ITM_LINE_NUM, ITM_NET_PRICE,
       UPDATED_DATE, versions
FROM ranked
WHERE rn = 1 AND DELETED_DATE IS NULL
