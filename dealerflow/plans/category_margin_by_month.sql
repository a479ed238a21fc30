-- Accepted invoice lines per part category and close month: lines, net price, net cost and margin.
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
), m AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY DLR_CODE, INV_NUMBER, INV_OPEN_DATE, INV_CLOSE_DATE, TRANS_TYPE, INV_RET_WHOLE_FLAG, INV_PAYMENT_CODE, INV_REPAIR_ORDER_NUM, INV_TOTAL_COST, INV_TOTAL_PRICE, INV_TOTAL_TAX, INV_TOTAL_MISC, CUST_NUMBER, BILL_NUMBER, BILL_FIRST_NAME, BILL_LAST_NAME, BILL_FULL_NAME, BILL_COMPANY_NAME, BILL_ADDRESS, BILL_CITY, BILL_STATE, BILL_POSTAL_CODE, BILL_BUS_PHONE, BILL_EMAIL, BILL_BUS_PERSON_FLAG, SHIP_FULL_NAME, SHIP_CITY, SHIP_POSTAL_CODE, ITM_LINE_NUM, ITM_PART_NUMBER, ITM_PART_NUMBER_DMS, ITM_MANUFACTURER_DMS, ITM_PART_DESC, ITM_EMP_ID, ITM_QTY, ITM_CORE_QTY, ITM_UNIT_COST, ITM_UNIT_PRICE, ITM_UNIT_CORE_COST, ITM_UNIT_CORE_PRICE, ITM_NET_COST, ITM_NET_PRICE, ITM_OEM_SALE_FLAG ORDER BY file_ts, src_file, src_line) = 1
                 THEN 'N' ELSE 'Y' END AS IsDuplicate
  FROM c
), t AS (
  SELECT src_file, src_line, DLR_CODE, INV_NUMBER, ITM_PART_NUMBER, TRANS_TYPE, IsDuplicate,
         TRY_CAST(TRY_CAST(ITM_LINE_NUM AS DECIMAL(38,10)) AS INTEGER) AS ITM_LINE_NUM,
         epoch_ms(try_strptime(upper(trim(INV_OPEN_DATE)), '%d-%b-%Y')) AS INV_OPEN_DATE, epoch_ms(try_strptime(upper(trim(INV_CLOSE_DATE)), '%d-%b-%Y')) AS INV_CLOSE_DATE,
         TRY_CAST(trim(INV_TOTAL_COST) AS DECIMAL(18,2)) AS INV_TOTAL_COST, TRY_CAST(trim(INV_TOTAL_PRICE) AS DECIMAL(18,2)) AS INV_TOTAL_PRICE, TRY_CAST(trim(ITM_QTY) AS DECIMAL(18,2)) AS ITM_QTY, TRY_CAST(trim(ITM_UNIT_COST) AS DECIMAL(18,2)) AS ITM_UNIT_COST, TRY_CAST(trim(ITM_UNIT_PRICE) AS DECIMAL(18,2)) AS ITM_UNIT_PRICE,
         INV_RET_WHOLE_FLAG, INV_PAYMENT_CODE, BILL_NUMBER, ITM_PART_NUMBER_DMS, ITM_EMP_ID,
         TRY_CAST(trim(ITM_NET_PRICE) AS DECIMAL(18,2)) AS ITM_NET_PRICE,
         TRY_CAST(trim(ITM_NET_COST) AS DECIMAL(18,2)) AS ITM_NET_COST
  FROM m
), d AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code, min(nullif(upper(trim(DLR_NAME)), '')) AS name FROM dealer_master GROUP BY 1
), h AS (
  SELECT upper(trim(DLR_CODE)) AS DLR_CODE, upper(trim(INV_NUMBER)) AS INV_NUMBER,
         upper(trim(ITM_PART_NUMBER)) AS ITM_PART_NUMBER, upper(trim(TRANS_TYPE)) AS TRANS_TYPE, ITM_LINE_NUM,
         max(INV_CLOSE_DATE) AS ci
  FROM invoice_history WHERE DELETED_DATE IS NULL GROUP BY 1, 2, 3, 4, 5
), j AS (
  SELECT t.*, d.name AS DLR_NAME, h.ci AS CI_INV_CLOSE_DATE
  FROM t
  LEFT JOIN d ON t.DLR_CODE = d.code
  LEFT JOIN h ON t.DLR_CODE = h.DLR_CODE AND t.INV_NUMBER = h.INV_NUMBER AND t.ITM_PART_NUMBER = h.ITM_PART_NUMBER
             AND t.TRANS_TYPE = h.TRANS_TYPE AND t.ITM_LINE_NUM = h.ITM_LINE_NUM
), r AS (
  SELECT *, list_filter([
    CASE WHEN INV_CLOSE_DATE IS NULL THEN 'RI01' END,
    CASE WHEN INV_TOTAL_COST IS NULL AND INV_TOTAL_PRICE IS NULL AND INV_OPEN_DATE IS NULL AND INV_CLOSE_DATE IS NULL
              AND TRANS_TYPE IS NULL AND INV_RET_WHOLE_FLAG IS NULL THEN 'RI02' END,
    CASE WHEN length(INV_PAYMENT_CODE) > 256 THEN 'RI03' END,
    CASE WHEN INV_CLOSE_DATE > 1735776000000 THEN 'RI04' END,
    CASE WHEN INV_CLOSE_DATE < CI_INV_CLOSE_DATE THEN 'RI05' END,
    CASE WHEN INV_CLOSE_DATE = CI_INV_CLOSE_DATE THEN 'RI06' END,
    CASE WHEN DLR_NAME IS NULL THEN 'RI07' END,
    CASE WHEN length(BILL_NUMBER) > 32 THEN 'RI09' END,
    CASE WHEN length(ITM_PART_NUMBER) > 40 THEN 'RI14' END,
    CASE WHEN length(ITM_PART_NUMBER_DMS) > 60 THEN 'RI15' END,
    CASE WHEN ITM_QTY < -10000 THEN 'RI16' END,
    CASE WHEN ITM_QTY > 10000 THEN 'RI17' END,
    CASE WHEN ITM_QTY * ITM_UNIT_COST > 100000 THEN 'RI18' END,
    CASE WHEN ITM_UNIT_COST > 20000 THEN 'RI19' END,
    CASE WHEN ITM_UNIT_PRICE > 20000 THEN 'RI20' END,
    CASE WHEN length(ITM_EMP_ID) > 30 THEN 'RI21' END,
    CASE WHEN length(BILL_NUMBER) > 32 THEN 'RI37' END,
    CASE WHEN IsDuplicate = 'Y' THEN 'RI43' END], lambda x: x IS NOT NULL) AS ids
  FROM j
), ok AS (
  SELECT *, regexp_replace(ITM_PART_NUMBER, '[-" ]', '', 'g') AS c1 FROM r WHERE len(ids) = 0
), cands AS (
  SELECT *, regexp_replace(regexp_replace(c1, '^(DT|PK)', ''), 'DSP$', '') AS c2 FROM ok
), cat AS (
  SELECT DISTINCT upper(trim(PART_NUMBER)) AS pn FROM part_master
), matched AS (
  SELECT cands.*,
         CASE WHEN c1 IN (SELECT pn FROM cat) THEN c1
              WHEN c2 IN (SELECT pn FROM cat) THEN c2
              WHEN ITM_PART_NUMBER_DMS IN (SELECT pn FROM cat) THEN ITM_PART_NUMBER_DMS END AS PART_NUMBER
  FROM cands
), parts AS (
  SELECT pn, PCAT_CODE FROM (
    SELECT upper(trim(PART_NUMBER)) AS pn, PCAT_CODE,
           row_number() OVER (PARTITION BY upper(trim(PART_NUMBER)) ORDER BY PCAT_CODE NULLS LAST) AS pick
    FROM part_master
  ) WHERE pick = 1
), g AS (
  SELECT p.PCAT_CODE, strftime(epoch_ms(m.INV_CLOSE_DATE), '%Y%m') AS YEARMONTH, count(*) AS lines,
         CAST(sum(m.ITM_NET_PRICE) AS DECIMAL(28,2)) AS net_price, CAST(sum(m.ITM_NET_COST) AS DECIMAL(28,2)) AS net_cost
  FROM matched m LEFT JOIN parts p ON m.PART_NUMBER = p.pn
  GROUP BY 1, 2
)
SELECT *, CAST(net_price - net_cost AS DECIMAL(28,2)) AS margin,
       CASE WHEN net_price <> 0 THEN CAST(net_price - net_cost AS DOUBLE) / CAST(net_price AS DOUBLE) END AS margin_share
FROM g
