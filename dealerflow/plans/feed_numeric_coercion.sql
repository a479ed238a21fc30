-- Invoice quantities and line numbers the lenient way: empty means zero, junk means null.
WITH v AS (
  SELECT src_file, src_line, CASE WHEN ITM_LINE_NUM IS NULL OR trim(ITM_LINE_NUM) = '' THEN 0 WHEN regexp_full_match(trim(ITM_LINE_NUM), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ITM_LINE_NUM) AS DECIMAL(38,10))) AS INTEGER) END AS ITM_LINE_NUM,
         CASE WHEN ITM_QTY IS NULL OR trim(ITM_QTY) = '' THEN 0.0 WHEN regexp_full_match(trim(ITM_QTY), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ITM_QTY) AS DOUBLE) END AS ITM_QTY, CASE WHEN ITM_CORE_QTY IS NULL OR trim(ITM_CORE_QTY) = '' THEN 0.0 WHEN regexp_full_match(trim(ITM_CORE_QTY), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ITM_CORE_QTY) AS DOUBLE) END AS ITM_CORE_QTY
  FROM invoice_feed
)
SELECT *, CAST((ITM_LINE_NUM IS NULL)::INT + (ITM_QTY IS NULL)::INT + (ITM_CORE_QTY IS NULL)::INT AS INTEGER) AS bad FROM v
