-- One row per dealer and employee id across salespeople and managers of the latest accepted deals.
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
  SELECT *, row_number() OVER (PARTITION BY DLR_CODE, CONTRACT_TYPE, SALE_TYPE, PURCHASE_ORDER_DATE, CONTRACT_DATE, DELIVERY_DATE, REVERSAL_DATE, INVENTORY_DATE, DEAL_NUMBER, DEAL_STATUS, DEAL_STATUS_DATE, VIN, TYPE_CODE, MAKE, MODEL, MODEL_YEAR, TRIM_LEVEL, EXT_COLOR_DESC, BODY_DESC, BODY_DOOR_CNT, TRANSMISSION_DESC, ENGINE_DESC, SVF_FEATURE_DESC, MODEL_CODE, STOCK_NUMBER, INVOICE_PRICE, COST, LIST_PRICE, VEHICLE_SALE_PRICE, TOTAL_TAXES, TOTAL_GROSS_PROFIT, FRONTEND_GROSS_PROFIT, BACKEND_GROSS_PROFIT, COMMENTS, DELIVERY_ODOMETER, TOTAL_FINANCE_AMOUNT, FINANCE_APR, CONTRACT_TERM, MONTHLY_PAYMENT, BUYER_ID, BUYER_FIRST_NAME, BUYER_LAST_NAME, BUYER_FULL_NAME, BUYER_BIRTH_DATE, BUYER_HOME_ADDR, BUYER_ADDR_CITY, BUYER_ADDR_REGION, BUYER_ADDR_POSTAL_CODE, BUYER_HOME_PHONE_NUM, BUYER_EMAIL_ADDRESS, SALES_MGR_ID, SALES_MGR_FIRST_NAME, SALES_MGR_LAST_NAME, SALES_MGR_FULL_NAME, FI_MGR_ID, FI_MGR_FIRST_NAME, FI_MGR_LAST_NAME, FI_MGR_FULL_NAME, SALES_PEOPLE, TRADE_VEHICLES, SER_CONT_COST, SER_CONT_PROVIDER ORDER BY file_ts, src_file, src_line) AS copy_no
  FROM c
), d AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code, min(nullif(upper(trim(DLR_NAME)), '')) AS name FROM dealer_master GROUP BY 1
), h AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, PURCHASE_ORDER_DATE, DELETED_DATE,
         row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN
                            ORDER BY UPDATED_DATE DESC, PURCHASE_ORDER_DATE DESC, DELETED_DATE DESC NULLS LAST) AS rn
  FROM sales_history
), s AS (
  SELECT m.*, epoch_ms(try_strptime(m.PURCHASE_ORDER_DATE, '%m/%d/%Y')) AS po_ms,
         CASE WHEN h.DELETED_DATE IS NULL THEN h.PURCHASE_ORDER_DATE END AS prev_po, d.name AS dealer_name
  FROM m
  LEFT JOIN d ON m.DLR_CODE = d.code
  LEFT JOIN h ON h.rn = 1 AND m.DLR_CODE = h.DLR_CODE AND m.DEAL_NUMBER = h.DEAL_NUMBER AND m.VIN = h.VIN
), ok AS (
  SELECT * FROM s
  WHERE NOT coalesce(po_ms < prev_po, false) AND VIN IS NOT NULL AND length(VIN) = 17
    AND (MAKE IS NULL OR MAKE IN ('AUDI', 'VOLKSWAGEN')) AND dealer_name IS NOT NULL AND copy_no = 1
), deals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN
                                 ORDER BY file_ts DESC, src_file DESC, src_line DESC) AS latest_no
    FROM ok
  ) WHERE latest_no = 1
), people AS (
  SELECT DLR_CODE, file_ts, src_file, src_line, lst, unnest(range(1, len(lst) + 1)) AS pos
  FROM (SELECT *, string_split(SALES_PEOPLE, '|') AS lst FROM deals WHERE SALES_PEOPLE IS NOT NULL)
), cands AS (
  SELECT DLR_CODE, file_ts, src_file, src_line, string_split(lst[pos], '~')[1] AS SDE_EMP_ID, 'P' AS SDE_TYPE,
         string_split(lst[pos], '~')[3] AS SDE_FIRST_NAME, string_split(lst[pos], '~')[5] AS SDE_LAST_NAME,
         string_split(lst[pos], '~')[7] AS SDE_FULL_NAME, 1 AS role, pos
  FROM people
  UNION ALL
  SELECT DLR_CODE, file_ts, src_file, src_line, SALES_MGR_ID, 'M', SALES_MGR_FIRST_NAME, SALES_MGR_LAST_NAME,
         SALES_MGR_FULL_NAME, 2, 0
  FROM deals
  UNION ALL
  SELECT DLR_CODE, file_ts, src_file, src_line, FI_MGR_ID, 'F', FI_MGR_FIRST_NAME, FI_MGR_LAST_NAME,
         FI_MGR_FULL_NAME, 3, 0
  FROM deals
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY DLR_CODE, SDE_EMP_ID
                                 ORDER BY file_ts DESC, src_file DESC, src_line DESC, role DESC, pos DESC) AS pick
    FROM cands WHERE length(trim(SDE_EMP_ID)) > 0
  ) WHERE pick = 1
), known AS (
  SELECT DISTINCT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE, nullif(upper(trim(EMP_ID)), '') AS EMP_ID
  FROM sales_history WHERE nullif(upper(trim(EMP_ID)), '') IS NOT NULL
)
SELECT b.DLR_CODE, b.SDE_EMP_ID, b.SDE_TYPE, b.SDE_FIRST_NAME, b.SDE_LAST_NAME, b.SDE_FULL_NAME,
       CASE WHEN k.EMP_ID IS NULL THEN 'Y' ELSE 'N' END AS IS_NEW
FROM best b LEFT JOIN known k ON b.DLR_CODE = k.DLR_CODE AND b.SDE_EMP_ID = k.EMP_ID
