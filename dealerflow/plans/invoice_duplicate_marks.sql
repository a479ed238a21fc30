-- Every invoice line with the size of its copy group and whether it repeats an earlier line.
WITH c AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
         nullif(upper(trim(INV_NUMBER)), '') AS INV_NUMBER,
         nullif(upper(trim(INV_OPEN_DATE)), '') AS INV_OPEN_DATE,
         nullif(upper(trim(INV_CLOSE_DATE)), '') AS INV_CLOSE_DATE,
         nullif(upper(trim(TRANS_TYPE)), '') AS TRANS_TYPE,
         nullif(upper(trim(INV_RET_WHOLE_FLAG)), '') AS INV_RET_WHOLE_FLAG,
         nullif(upper(trim(INV_PAYMENT_CODE)), '') AS INV_PAYMENT_CODE,
         nullif(upper(trim(INV_REPAIR_ORDER_NUM)), '') AS INV_REPAIR_ORDER_NUM,
         nullif(upper(trim(INV_TOTAL_COST)), '') AS INV_TOTAL_COST,
         nullif(upper(trim(INV_TOTAL_PRICE)), '') AS INV_TOTAL_PRICE,
         nullif(upper(trim(INV_TOTAL_TAX)), '') AS INV_TOTAL_TAX,
         nullif(upper(trim(INV_TOTAL_MISC)), '') AS INV_TOTAL_MISC,
         nullif(upper(trim(CUST_NUMBER)), '') AS CUST_NUMBER,
         nullif(upper(trim(BILL_NUMBER)), '') AS BILL_NUMBER,
         nullif(upper(trim(BILL_FIRST_NAME)), '') AS BILL_FIRST_NAME,
         nullif(upper(trim(BILL_LAST_NAME)), '') AS BILL_LAST_NAME,
         nullif(upper(trim(BILL_FULL_NAME)), '') AS BILL_FULL_NAME,
         nullif(upper(trim(BILL_COMPANY_NAME)), '') AS BILL_COMPANY_NAME,
         nullif(upper(trim(BILL_ADDRESS)), '') AS BILL_ADDRESS,
         nullif(upper(trim(BILL_CITY)), '') AS BILL_CITY,
         nullif(upper(trim(BILL_STATE)), '') AS BILL_STATE,
         nullif(upper(trim(BILL_POSTAL_CODE)), '') AS BILL_POSTAL_CODE,
         nullif(upper(trim(BILL_BUS_PHONE)), '') AS BILL_BUS_PHONE,
         nullif(upper(trim(BILL_EMAIL)), '') AS BILL_EMAIL,
         nullif(upper(trim(BILL_BUS_PERSON_FLAG)), '') AS BILL_BUS_PERSON_FLAG,
         nullif(upper(trim(SHIP_FULL_NAME)), '') AS SHIP_FULL_NAME,
         nullif(upper(trim(SHIP_CITY)), '') AS SHIP_CITY,
         nullif(upper(trim(SHIP_POSTAL_CODE)), '') AS SHIP_POSTAL_CODE,
         nullif(upper(trim(ITM_LINE_NUM)), '') AS ITM_LINE_NUM,
         nullif(upper(trim(ITM_PART_NUMBER)), '') AS ITM_PART_NUMBER,
         nullif(upper(trim(ITM_PART_NUMBER_DMS)), '') AS ITM_PART_NUMBER_DMS,
         nullif(upper(trim(ITM_MANUFACTURER_DMS)), '') AS ITM_MANUFACTURER_DMS,
         nullif(upper(trim(ITM_PART_DESC)), '') AS ITM_PART_DESC,
         nullif(upper(trim(ITM_EMP_ID)), '') AS ITM_EMP_ID,
         nullif(upper(trim(ITM_QTY)), '') AS ITM_QTY,
         nullif(upper(trim(ITM_CORE_QTY)), '') AS ITM_CORE_QTY,
         nullif(upper(trim(ITM_UNIT_COST)), '') AS ITM_UNIT_COST,
         nullif(upper(trim(ITM_UNIT_PRICE)), '') AS ITM_UNIT_PRICE,
         nullif(upper(trim(ITM_UNIT_CORE_COST)), '') AS ITM_UNIT_CORE_COST,
         nullif(upper(trim(ITM_UNIT_CORE_PRICE)), '') AS ITM_UNIT_CORE_PRICE,
         nullif(upper(trim(ITM_NET_COST)), '') AS ITM_NET_COST,
         nullif(upper(trim(ITM_NET_PRICE)), '') AS ITM_NET_PRICE,
         nullif(upper(trim(ITM_OEM_SALE_FLAG)), '') AS ITM_OEM_SALE_FLAG,
         src_file, src_line, file_ts
  FROM invoice_feed
)
SELECT src_file, src_line, DLR_CODE, INV_NUMBER,
       count(*) OVER (PARTITION BY DLR_CODE, INV_NUMBER, INV_OPEN_DATE, INV_CLOSE_DATE, TRANS_TYPE, INV_RET_WHOLE_FLAG, INV_PAYMENT_CODE, INV_REPAIR_ORDER_NUM, INV_TOTAL_COST, INV_TOTAL_PRICE, INV_TOTAL_TAX, INV_TOTAL_MISC, CUST_NUMBER, BILL_NUMBER, BILL_FIRST_NAME, BILL_LAST_NAME, BILL_FULL_NAME, BILL_COMPANY_NAME, BILL_ADDRESS, BILL_CITY, BILL_STATE, BILL_POSTAL_CODE, BILL_BUS_PHONE, BILL_EMAIL, BILL_BUS_PERSON_FLAG, SHIP_FULL_NAME, SHIP_CITY, SHIP_POSTAL_CODE, ITM_LINE_NUM, ITM_PART_NUMBER, ITM_PART_NUMBER_DMS, ITM_MANUFACTURER_DMS, ITM_PART_DESC, ITM_EMP_ID, ITM_QTY, ITM_CORE_QTY, ITM_UNIT_COST, ITM_UNIT_PRICE, ITM_UNIT_CORE_COST, ITM_UNIT_CORE_PRICE, ITM_NET_COST, ITM_NET_PRICE, ITM_OEM_SALE_FLAG) AS copies,
       CASE WHEN row_number() OVER (PARTITION BY DLR_CODE, INV_NUMBER, INV_OPEN_DATE, INV_CLOSE_DATE, TRANS_TYPE, INV_RET_WHOLE_FLAG, INV_PAYMENT_CODE, INV_REPAIR_ORDER_NUM, INV_TOTAL_COST, INV_TOTAL_PRICE, INV_TOTAL_TAX, INV_TOTAL_MISC, CUST_NUMBER, BILL_NUMBER, BILL_FIRST_NAME, BILL_LAST_NAME, BILL_FULL_NAME, BILL_COMPANY_NAME, BILL_ADDRESS, BILL_CITY, BILL_STATE, BILL_POSTAL_CODE, BILL_BUS_PHONE, BILL_EMAIL, BILL_BUS_PERSON_FLAG, SHIP_FULL_NAME, SHIP_CITY, SHIP_POSTAL_CODE, ITM_LINE_NUM, ITM_PART_NUMBER, ITM_PART_NUMBER_DMS, ITM_MANUFACTURER_DMS, ITM_PART_DESC, ITM_EMP_ID, ITM_QTY, ITM_CORE_QTY, ITM_UNIT_COST, ITM_UNIT_PRICE, ITM_UNIT_CORE_COST, ITM_UNIT_CORE_PRICE, ITM_NET_COST, ITM_NET_PRICE, ITM_OEM_SALE_FLAG ORDER BY file_ts, src_file, src_line) = 1
            THEN 'N' ELSE 'Y' END AS IsDuplicate
FROM c
