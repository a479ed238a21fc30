-- Share of rejected and repeated rows per feed and dealer.
WITH sales_status AS (
  WITH c AS (
    SELECT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
           nullif(upper(trim(CONTRACT_TYPE)), '') AS CONTRACT_TYPE,
           nullif(upper(trim(SALE_TYPE)), '') AS SALE_TYPE,
           nullif(upper(trim(PURCHASE_ORDER_DATE)), '') AS PURCHASE_ORDER_DATE,
           nullif(upper(trim(CONTRACT_DATE)), '') AS CONTRACT_DATE,
           nullif(upper(trim(DELIVERY_DATE)), '') AS DELIVERY_DATE,
           nullif(upper(trim(REVERSAL_DATE)), '') AS REVERSAL_DATE,
           nullif(upper(trim(INVENTORY_DATE)), '') AS INVENTORY_DATE,
           nullif(upper(trim(DEAL_NUMBER)), '') AS DEAL_NUMBER,
           nullif(upper(trim(DEAL_STATUS)), '') AS DEAL_STATUS,
           nullif(upper(trim(DEAL_STATUS_DATE)), '') AS DEAL_STATUS_DATE,
           nullif(upper(trim(VIN)), '') AS VIN,
           nullif(upper(trim(TYPE_CODE)), '') AS TYPE_CODE,
           nullif(upper(trim(MAKE)), '') AS MAKE,
           nullif(upper(trim(MODEL)), '') AS MODEL,
           nullif(upper(trim(MODEL_YEAR)), '') AS MODEL_YEAR,
           nullif(upper(trim(TRIM_LEVEL)), '') AS TRIM_LEVEL,
           nullif(upper(trim(EXT_COLOR_DESC)), '') AS EXT_COLOR_DESC,
           nullif(upper(trim(BODY_DESC)), '') AS BODY_DESC,
           nullif(upper(trim(BODY_DOOR_CNT)), '') AS BODY_DOOR_CNT,
           nullif(upper(trim(TRANSMISSION_DESC)), '') AS TRANSMISSION_DESC,
           nullif(upper(trim(ENGINE_DESC)), '') AS ENGINE_DESC,
           nullif(upper(trim(SVF_FEATURE_DESC)), '') AS SVF_FEATURE_DESC,
           nullif(upper(trim(MODEL_CODE)), '') AS MODEL_CODE,
           nullif(upper(trim(STOCK_NUMBER)), '') AS STOCK_NUMBER,
           nullif(upper(trim(INVOICE_PRICE)), '') AS INVOICE_PRICE,
           nullif(upper(trim(COST)), '') AS COST,
           nullif(upper(trim(LIST_PRICE)), '') AS LIST_PRICE,
           nullif(upper(trim(VEHICLE_SALE_PRICE)), '') AS VEHICLE_SALE_PRICE,
           nullif(upper(trim(TOTAL_TAXES)), '') AS TOTAL_TAXES,
           nullif(upper(trim(TOTAL_GROSS_PROFIT)), '') AS TOTAL_GROSS_PROFIT,
           nullif(upper(trim(FRONTEND_GROSS_PROFIT)), '') AS FRONTEND_GROSS_PROFIT,
           nullif(upper(trim(BACKEND_GROSS_PROFIT)), '') AS BACKEND_GROSS_PROFIT,
           nullif(upper(trim(COMMENTS)), '') AS COMMENTS,
           nullif(upper(trim(DELIVERY_ODOMETER)), '') AS DELIVERY_ODOMETER,
           nullif(upper(trim(TOTAL_FINANCE_AMOUNT)), '') AS TOTAL_FINANCE_AMOUNT,
           nullif(upper(trim(FINANCE_APR)), '') AS FINANCE_APR,
           nullif(upper(trim(CONTRACT_TERM)), '') AS CONTRACT_TERM,
           nullif(upper(trim(MONTHLY_PAYMENT)), '') AS MONTHLY_PAYMENT,
           nullif(upper(trim(BUYER_ID)), '') AS BUYER_ID,
           nullif(upper(trim(BUYER_FIRST_NAME)), '') AS BUYER_FIRST_NAME,
           nullif(upper(trim(BUYER_LAST_NAME)), '') AS BUYER_LAST_NAME,
           nullif(upper(trim(BUYER_FULL_NAME)), '') AS BUYER_FULL_NAME,
           nullif(upper(trim(BUYER_BIRTH_DATE)), '') AS BUYER_BIRTH_DATE,
           nullif(upper(trim(BUYER_HOME_ADDR)), '') AS BUYER_HOME_ADDR,
           nullif(upper(trim(BUYER_ADDR_CITY)), '') AS BUYER_ADDR_CITY,
           nullif(upper(trim(BUYER_ADDR_REGION)), '') AS BUYER_ADDR_REGION,
           nullif(upper(trim(BUYER_ADDR_POSTAL_CODE)), '') AS BUYER_ADDR_POSTAL_CODE,
           nullif(upper(trim(BUYER_HOME_PHONE_NUM)), '') AS BUYER_HOME_PHONE_NUM,
           nullif(upper(trim(BUYER_EMAIL_ADDRESS)), '') AS BUYER_EMAIL_ADDRESS,
           nullif(upper(trim(SALES_MGR_ID)), '') AS SALES_MGR_ID,
           nullif(upper(trim(SALES_MGR_FIRST_NAME)), '') AS SALES_MGR_FIRST_NAME,
           nullif(upper(trim(SALES_MGR_LAST_NAME)), '') AS SALES_MGR_LAST_NAME,
           nullif(upper(trim(SALES_MGR_FULL_NAME)), '') AS SALES_MGR_FULL_NAME,
           nullif(upper(trim(FI_MGR_ID)), '') AS FI_MGR_ID,
           nullif(upper(trim(FI_MGR_FIRST_NAME)), '') AS FI_MGR_FIRST_NAME,
           nullif(upper(trim(FI_MGR_LAST_NAME)), '') AS FI_MGR_LAST_NAME,
           nullif(upper(trim(FI_MGR_FULL_NAME)), '') AS FI_MGR_FULL_NAME,
           nullif(upper(trim(SALES_PEOPLE)), '') AS SALES_PEOPLE,
           nullif(upper(trim(TRADE_VEHICLES)), '') AS TRADE_VEHICLES,
           nullif(upper(trim(SER_CONT_COST)), '') AS SER_CONT_COST,
           nullif(upper(trim(SER_CONT_PROVIDER)), '') AS SER_CONT_PROVIDER,
           src_file, src_line, file_ts
    FROM vehicle_sales_feed
  ), m AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY DLR_CODE, CONTRACT_TYPE, SALE_TYPE, PURCHASE_ORDER_DATE, CONTRACT_DATE, DELIVERY_DATE, REVERSAL_DATE, INVENTORY_DATE, DEAL_NUMBER, DEAL_STATUS, DEAL_STATUS_DATE, VIN, TYPE_CODE, MAKE, MODEL, MODEL_YEAR, TRIM_LEVEL, EXT_COLOR_DESC, BODY_DESC, BODY_DOOR_CNT, TRANSMISSION_DESC, ENGINE_DESC, SVF_FEATURE_DESC, MODEL_CODE, STOCK_NUMBER, INVOICE_PRICE, COST, LIST_PRICE, VEHICLE_SALE_PRICE, TOTAL_TAXES, TOTAL_GROSS_PROFIT, FRONTEND_GROSS_PROFIT, BACKEND_GROSS_PROFIT, COMMENTS, DELIVERY_ODOMETER, TOTAL_FINANCE_AMOUNT, FINANCE_APR, CONTRACT_TERM, MONTHLY_PAYMENT, BUYER_ID, BUYER_FIRST_NAME, BUYER_LAST_NAME, BUYER_FULL_NAME, BUYER_BIRTH_DATE, BUYER_HOME_ADDR, BUYER_ADDR_CITY, BUYER_ADDR_REGION, BUYER_ADDR_POSTAL_CODE, BUYER_HOME_PHONE_NUM, BUYER_EMAIL_ADDRESS, SALES_MGR_ID, SALES_MGR_FIRST_NAME, SALES_MGR_LAST_NAME, SALES_MGR_FULL_NAME, FI_MGR_ID, FI_MGR_FIRST_NAME, FI_MGR_LAST_NAME, FI_MGR_FULL_NAME, SALES_PEOPLE, TRADE_VEHICLES, SER_CONT_COST, SER_CONT_PROVIDER ORDER BY file_ts, src_file, src_line) = 1
                   THEN 'N' ELSE 'Y' END AS IsDuplicate
    FROM c
  ), d AS (
    SELECT nullif(upper(trim(DLR_CODE)), '') AS code, min(nullif(upper(trim(DLR_NAME)), '')) AS name FROM dealer_master GROUP BY 1
  ), h AS (
    SELECT DLR_CODE, DEAL_NUMBER, VIN, PURCHASE_ORDER_DATE, DELETED_DATE,
           row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN
                              ORDER BY UPDATED_DATE DESC, PURCHASE_ORDER_DATE DESC, DELETED_DATE DESC NULLS LAST) AS rn
    FROM sales_history
  ), j AS (
    SELECT m.src_file, m.src_line, m.DLR_CODE, m.DEAL_NUMBER, m.VIN, m.MAKE, m.MODEL, m.MODEL_YEAR, m.BUYER_ID,
           epoch_ms(try_strptime(m.PURCHASE_ORDER_DATE, '%m/%d/%Y')) AS PURCHASE_ORDER_DATE,
           CASE WHEN h.DELETED_DATE IS NULL THEN h.PURCHASE_ORDER_DATE END AS PREV_PURCHASE_ORDER_DATE,
           d.name AS DLR_NAME, m.IsDuplicate
    FROM m
    LEFT JOIN d ON m.DLR_CODE = d.code
    LEFT JOIN h ON h.rn = 1 AND m.DLR_CODE = h.DLR_CODE AND m.DEAL_NUMBER = h.DEAL_NUMBER AND m.VIN = h.VIN
  ), r AS (
    SELECT *, list_filter([
      CASE WHEN PURCHASE_ORDER_DATE < PREV_PURCHASE_ORDER_DATE THEN 'RV01' END,
      CASE WHEN length(VIN) <> 17 THEN 'RV02' END,
      CASE WHEN VIN IS NULL THEN 'RV03' END,
      CASE WHEN MAKE NOT IN ('AUDI', 'VOLKSWAGEN') THEN 'RV04' END,
      CASE WHEN DLR_NAME IS NULL THEN 'RV05' END,
      CASE WHEN IsDuplicate = 'Y' THEN 'RV06' END,
      CASE WHEN MAKE IS NULL THEN 'RV07' END,
      CASE WHEN MODEL IS NULL THEN 'RV08' END,
      CASE WHEN MODEL_YEAR IS NULL THEN 'RV09' END,
      CASE WHEN BUYER_ID IS NULL THEN 'RV10' END], lambda x: x IS NOT NULL) AS ids
    FROM j
  )
  SELECT src_file, src_line, DLR_CODE, DEAL_NUMBER, VIN, MAKE, PURCHASE_ORDER_DATE, PREV_PURCHASE_ORDER_DATE, DLR_NAME,
         IsDuplicate,
         CASE WHEN list_has_any(ids, ['RV01', 'RV02', 'RV03', 'RV04', 'RV05', 'RV06']) THEN 'REJECTED' ELSE 'SUCCESS' END AS prc,
         ids AS rule_ids
  FROM r
),
invoice_status AS (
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
           INV_RET_WHOLE_FLAG, INV_PAYMENT_CODE, BILL_NUMBER, ITM_PART_NUMBER_DMS, ITM_EMP_ID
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
  )
  SELECT src_file, src_line, DLR_CODE, INV_NUMBER, ITM_LINE_NUM, INV_CLOSE_DATE, CI_INV_CLOSE_DATE, IsDuplicate,
         CASE WHEN len(ids) > 0 THEN 'REJECTED' ELSE 'SUCCESS' END AS prc, ids AS rule_ids
  FROM r
),
service_status AS (
  WITH f AS (
    SELECT src_file, src_line,
           nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE, nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER,
           epoch_ms(try_strptime(upper(trim(RO_CLOSE_DATE)), '%d-%b-%Y')) AS RO_CLOSE_DATE,
           epoch_ms(try_strptime(upper(trim(RO_OPEN_DATE)), '%d-%b-%Y')) AS RO_OPEN_DATE,
           TRY_CAST(trim(TOTAL_REPAIR_ORDER_PRICE) AS DECIMAL(18,2)) AS price,
           TRY_CAST(trim(TOTAL_REPAIR_ORDER_COST) AS DECIMAL(18,2)) AS cost,
           nullif(upper(trim(VEH_VIN)), '') AS vin, nullif(upper(trim(VEH_MAKE)), '') AS make,
           nullif(upper(trim(OPERATIONS_CLOB)), '') AS clob
    FROM repair_order_feed
  ), d AS (
    SELECT nullif(upper(trim(DLR_CODE)), '') AS code, min(nullif(upper(trim(DLR_NAME)), '')) AS name
    FROM dealer_master GROUP BY 1
  ), h AS (
    SELECT upper(trim(DEALER_CODE)) AS DEALER_CODE, upper(trim(RO_NUMBER)) AS RO_NUMBER, max(RO_CLOSE_DATE) AS ci
    FROM ro_history WHERE DELETED_DATE IS NULL GROUP BY 1, 2
  ), j AS (
    SELECT f.*, d.name, h.ci
    FROM f
    LEFT JOIN d ON f.DEALER_CODE = d.code
    LEFT JOIN h ON f.DEALER_CODE = h.DEALER_CODE AND f.RO_NUMBER = h.RO_NUMBER
  ), r AS (
    SELECT *, list_filter([
      CASE WHEN name IS NULL THEN 'RS01' END,
      CASE WHEN RO_NUMBER IS NULL THEN 'RS02' END,
      CASE WHEN RO_CLOSE_DATE IS NULL THEN 'RS03' END,
      CASE WHEN RO_CLOSE_DATE < 1356998400000 THEN 'RS04' END,
      CASE WHEN RO_CLOSE_DATE > ci THEN 'RS05' END,
      CASE WHEN RO_OPEN_DATE IS NULL THEN 'RS06' END,
      CASE WHEN RO_CLOSE_DATE < RO_OPEN_DATE THEN 'RS07' END,
      CASE WHEN price >= 100000 THEN 'RS08' END,
      CASE WHEN cost >= 100000 THEN 'RS09' END,
      CASE WHEN vin IS NULL THEN 'RS10' END,
      CASE WHEN length(vin) <> 17 THEN 'RS11' END,
      CASE WHEN clob IS NULL THEN 'RS12' END,
      CASE WHEN make <> 'VOLKSWAGEN' AND vin IS NULL THEN 'RS20' END], lambda x: x IS NOT NULL) AS ids
    FROM j
  )
  SELECT src_file, src_line, DEALER_CODE, RO_NUMBER, RO_CLOSE_DATE, RO_OPEN_DATE, ci AS CI_RO_CLOSE_DATE,
         CASE WHEN len(ids) > 0 THEN 'REJECTED' ELSE 'SUCCESS' END AS prc, ids AS rule_ids
  FROM r
),
all_rows AS (
  SELECT 'vehicle_sales' AS feed, DLR_CODE AS dealer_code, prc, rule_ids, IsDuplicate FROM sales_status
  UNION ALL SELECT 'invoice', DLR_CODE, prc, rule_ids, IsDuplicate FROM invoice_status
  UNION ALL SELECT 'service', DEALER_CODE, prc, rule_ids, NULL FROM service_status
)
SELECT feed, dealer_code, count(*) AS rows, count(*) FILTER (WHERE prc = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE IsDuplicate = 'Y') AS duplicate_rows,
       CAST(count(*) FILTER (WHERE prc = 'REJECTED') AS DOUBLE) / count(*) AS reject_share
FROM all_rows GROUP BY 1, 2
