-- Lines, quantity and net revenue per dealer and month over current stored invoice lines.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY DLR_CODE, INV_NUMBER, INV_CLOSE_DATE, ITM_PART_NUMBER, TRANS_TYPE, ITM_LINE_NUM
                            ORDER BY UPDATED_DATE DESC, CREATED_DATE DESC, ITM_NET_PRICE DESC NULLS LAST) AS rn
  FROM invoice_history
)
SELECT DLR_CODE, YEARMONTH, count(*) AS lines, sum(ITM_QTY) AS quantity,
       CAST(sum(ITM_NET_PRICE) AS DECIMAL(28,2)) AS net_revenue
FROM ranked
WHERE rn = 1 AND DELETED_DATE IS NULL
GROUP BY DLR_CODE, YEARMONTH
