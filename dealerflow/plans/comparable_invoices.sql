-- Latest undeleted stored close date and version count of the same invoice line, per feed row.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
         nullif(upper(trim(INV_NUMBER)), '') AS INV_NUMBER, nullif(upper(trim(ITM_PART_NUMBER)), '') AS ITM_PART_NUMBER,
         nullif(upper(trim(TRANS_TYPE)), '') AS TRANS_TYPE,
         TRY_CAST(TRY_CAST(trim(ITM_LINE_NUM) AS DECIMAL(38,10)) AS INTEGER) AS ITM_LINE_NUM
  FROM invoice_feed
), h AS (
  SELECT upper(trim(DLR_CODE)) AS DLR_CODE, upper(trim(INV_NUMBER)) AS INV_NUMBER,
         upper(trim(ITM_PART_NUMBER)) AS ITM_PART_NUMBER, upper(trim(TRANS_TYPE)) AS TRANS_TYPE, ITM_LINE_NUM,
         max(INV_CLOSE_DATE) AS ci, count(*) AS n
  FROM invoice_history WHERE DELETED_DATE IS NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT f.src_file, f.src_line, f.DLR_CODE, f.INV_NUMBER, f.ITM_PART_NUMBER, f.TRANS_TYPE, f.ITM_LINE_NUM,
       h.ci AS CI_INV_CLOSE_DATE, coalesce(h.n, 0) AS history_versions
FROM f
LEFT JOIN h ON f.DLR_CODE = h.DLR_CODE AND f.INV_NUMBER = h.INV_NUMBER AND f.ITM_PART_NUMBER = h.ITM_PART_NUMBER
           AND f.TRANS_TYPE = h.TRANS_TYPE AND f.ITM_LINE_NUM = h.ITM_LINE_NUM
