-- Per invoice feed column: rows, nulls, blanks, distinct values and value lengths.
WITH p AS (
  SELECT 'DLR_CODE' AS column_name, DLR_CODE AS v FROM invoice_feed
  UNION ALL SELECT 'INV_NUMBER' AS column_name, INV_NUMBER AS v FROM invoice_feed
  UNION ALL SELECT 'INV_OPEN_DATE' AS column_name, INV_OPEN_DATE AS v FROM invoice_feed
  UNION ALL SELECT 'INV_CLOSE_DATE' AS column_name, INV_CLOSE_DATE AS v FROM invoice_feed
  UNION ALL SELECT 'TRANS_TYPE' AS column_name, TRANS_TYPE AS v FROM invoice_feed
  UNION ALL SELECT 'INV_RET_WHOLE_FLAG' AS column_name, INV_RET_WHOLE_FLAG AS v FROM invoice_feed
  UNION ALL SELECT 'INV_PAYMENT_CODE' AS column_name, INV_PAYMENT_CODE AS v FROM invoice_feed
  UNION ALL SELECT 'INV_REPAIR_ORDER_NUM' AS column_name, INV_REPAIR_ORDER_NUM AS v FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_COST' AS column_name, INV_TOTAL_COST AS v FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_PRICE' AS column_name, INV_TOTAL_PRICE AS v FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_TAX' AS column_name, INV_TOTAL_TAX AS v FROM invoice_feed
  UNION ALL SELECT 'INV_TOTAL_MISC' AS column_name, INV_TOTAL_MISC AS v FROM invoice_feed
  UNION ALL SELECT 'CUST_NUMBER' AS column_name, CUST_NUMBER AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_NUMBER' AS column_name, BILL_NUMBER AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_FIRST_NAME' AS column_name, BILL_FIRST_NAME AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_LAST_NAME' AS column_name, BILL_LAST_NAME AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_FULL_NAME' AS column_name, BILL_FULL_NAME AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_COMPANY_NAME' AS column_name, BILL_COMPANY_NAME AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_ADDRESS' AS column_name, BILL_ADDRESS AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_CITY' AS column_name, BILL_CITY AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_STATE' AS column_name, BILL_STATE AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_POSTAL_CODE' AS column_name, BILL_POSTAL_CODE AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_BUS_PHONE' AS column_name, BILL_BUS_PHONE AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_EMAIL' AS column_name, BILL_EMAIL AS v FROM invoice_feed
  UNION ALL SELECT 'BILL_BUS_PERSON_FLAG' AS column_name, BILL_BUS_PERSON_FLAG AS v FROM invoice_feed
  UNION ALL SELECT 'SHIP_FULL_NAME' AS column_name, SHIP_FULL_NAME AS v FROM invoice_feed
  UNION ALL SELECT 'SHIP_CITY' AS column_name, SHIP_CITY AS v FROM invoice_feed
  UNION ALL SELECT 'SHIP_POSTAL_CODE' AS column_name, SHIP_POSTAL_CODE AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_LINE_NUM' AS column_name, ITM_LINE_NUM AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_PART_NUMBER' AS column_name, ITM_PART_NUMBER AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_PART_NUMBER_DMS' AS column_name, ITM_PART_NUMBER_DMS AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_MANUFACTURER_DMS' AS column_name, ITM_MANUFACTURER_DMS AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_PART_DESC' AS column_name, ITM_PART_DESC AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_EMP_ID' AS column_name, ITM_EMP_ID AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_QTY' AS column_name, ITM_QTY AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_CORE_QTY' AS column_name, ITM_CORE_QTY AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_COST' AS column_name, ITM_UNIT_COST AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_PRICE' AS column_name, ITM_UNIT_PRICE AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_CORE_COST' AS column_name, ITM_UNIT_CORE_COST AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_UNIT_CORE_PRICE' AS column_name, ITM_UNIT_CORE_PRICE AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_NET_COST' AS column_name, ITM_NET_COST AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_NET_PRICE' AS column_name, ITM_NET_PRICE AS v FROM invoice_feed
  UNION ALL SELECT 'ITM_OEM_SALE_FLAG' AS column_name, ITM_OEM_SALE_FLAG AS v FROM invoice_feed
  UNION ALL SELECT 'src_file' AS column_name, src_file AS v FROM invoice_feed
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v) = '') AS blanks, count(DISTINCT v) AS distinct_values,
       CAST(min(length(v)) AS INTEGER) AS min_length, CAST(max(length(v)) AS INTEGER) AS max_length
FROM p GROUP BY column_name
