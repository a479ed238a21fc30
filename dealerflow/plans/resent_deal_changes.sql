-- For each re-sent deal, the columns that changed between consecutive distinct versions.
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
), d AS (
  SELECT *, row_number() OVER (PARTITION BY DLR_CODE, CONTRACT_TYPE, SALE_TYPE, PURCHASE_ORDER_DATE, CONTRACT_DATE, DELIVERY_DATE, REVERSAL_DATE, INVENTORY_DATE, DEAL_NUMBER, DEAL_STATUS, DEAL_STATUS_DATE, VIN, TYPE_CODE, MAKE, MODEL, MODEL_YEAR, TRIM_LEVEL, EXT_COLOR_DESC, BODY_DESC, BODY_DOOR_CNT, TRANSMISSION_DESC, ENGINE_DESC, SVF_FEATURE_DESC, MODEL_CODE, STOCK_NUMBER, INVOICE_PRICE, COST, LIST_PRICE, VEHICLE_SALE_PRICE, TOTAL_TAXES, TOTAL_GROSS_PROFIT, FRONTEND_GROSS_PROFIT, BACKEND_GROSS_PROFIT, COMMENTS, DELIVERY_ODOMETER, TOTAL_FINANCE_AMOUNT, FINANCE_APR, CONTRACT_TERM, MONTHLY_PAYMENT, BUYER_ID, BUYER_FIRST_NAME, BUYER_LAST_NAME, BUYER_FULL_NAME, BUYER_BIRTH_DATE, BUYER_HOME_ADDR, BUYER_ADDR_CITY, BUYER_ADDR_REGION, BUYER_ADDR_POSTAL_CODE, BUYER_HOME_PHONE_NUM, BUYER_EMAIL_ADDRESS, SALES_MGR_ID, SALES_MGR_FIRST_NAME, SALES_MGR_LAST_NAME, SALES_MGR_FULL_NAME, FI_MGR_ID, FI_MGR_FIRST_NAME, FI_MGR_LAST_NAME, FI_MGR_FULL_NAME, SALES_PEOPLE, TRADE_VEHICLES, SER_CONT_COST, SER_CONT_PROVIDER ORDER BY file_ts, src_file, src_line) AS copy_no FROM c
), v AS (
  SELECT *, row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN ORDER BY file_ts, src_file, src_line) AS version
  FROM d WHERE copy_no = 1
)
SELECT cur.DLR_CODE, cur.DEAL_NUMBER, cur.VIN, CAST(cur.version AS INTEGER) AS version, cur.src_file, cur.src_line,
  list_filter([
    CASE WHEN cur.BACKEND_GROSS_PROFIT IS DISTINCT FROM prev.BACKEND_GROSS_PROFIT THEN 'BACKEND_GROSS_PROFIT' END,
    CASE WHEN cur.BODY_DESC IS DISTINCT FROM prev.BODY_DESC THEN 'BODY_DESC' END,
    CASE WHEN cur.BODY_DOOR_CNT IS DISTINCT FROM prev.BODY_DOOR_CNT THEN 'BODY_DOOR_CNT' END,
    CASE WHEN cur.BUYER_ADDR_CITY IS DISTINCT FROM prev.BUYER_ADDR_CITY THEN 'BUYER_ADDR_CITY' END,
    CASE WHEN cur.BUYER_ADDR_POSTAL_CODE IS DISTINCT FROM prev.BUYER_ADDR_POSTAL_CODE THEN 'BUYER_ADDR_POSTAL_CODE' END,
    CASE WHEN cur.BUYER_ADDR_REGION IS DISTINCT FROM prev.BUYER_ADDR_REGION THEN 'BUYER_ADDR_REGION' END,
    CASE WHEN cur.BUYER_BIRTH_DATE IS DISTINCT FROM prev.BUYER_BIRTH_DATE THEN 'BUYER_BIRTH_DATE' END,
    CASE WHEN cur.BUYER_EMAIL_ADDRESS IS DISTINCT FROM prev.BUYER_EMAIL_ADDRESS THEN 'BUYER_EMAIL_ADDRESS' END,
    CASE WHEN cur.BUYER_FIRST_NAME IS DISTINCT FROM prev.BUYER_FIRST_NAME THEN 'BUYER_FIRST_NAME' END,
    CASE WHEN cur.BUYER_FULL_NAME IS DISTINCT FROM prev.BUYER_FULL_NAME THEN 'BUYER_FULL_NAME' END,
    CASE WHEN cur.BUYER_HOME_ADDR IS DISTINCT FROM prev.BUYER_HOME_ADDR THEN 'BUYER_HOME_ADDR' END,
    CASE WHEN cur.BUYER_HOME_PHONE_NUM IS DISTINCT FROM prev.BUYER_HOME_PHONE_NUM THEN 'BUYER_HOME_PHONE_NUM' END,
    CASE WHEN cur.BUYER_ID IS DISTINCT FROM prev.BUYER_ID THEN 'BUYER_ID' END,
    CASE WHEN cur.BUYER_LAST_NAME IS DISTINCT FROM prev.BUYER_LAST_NAME THEN 'BUYER_LAST_NAME' END,
    CASE WHEN cur.COMMENTS IS DISTINCT FROM prev.COMMENTS THEN 'COMMENTS' END,
    CASE WHEN cur.CONTRACT_DATE IS DISTINCT FROM prev.CONTRACT_DATE THEN 'CONTRACT_DATE' END,
    CASE WHEN cur.CONTRACT_TERM IS DISTINCT FROM prev.CONTRACT_TERM THEN 'CONTRACT_TERM' END,
    CASE WHEN cur.CONTRACT_TYPE IS DISTINCT FROM prev.CONTRACT_TYPE THEN 'CONTRACT_TYPE' END,
    CASE WHEN cur.COST IS DISTINCT FROM prev.COST THEN 'COST' END,
    CASE WHEN cur.DEAL_NUMBER IS DISTINCT FROM prev.DEAL_NUMBER THEN 'DEAL_NUMBER' END,
    CASE WHEN cur.DEAL_STATUS IS DISTINCT FROM prev.DEAL_STATUS THEN 'DEAL_STATUS' END,
    CASE WHEN cur.DEAL_STATUS_DATE IS DISTINCT FROM prev.DEAL_STATUS_DATE THEN 'DEAL_STATUS_DATE' END,
    CASE WHEN cur.DELIVERY_DATE IS DISTINCT FROM prev.DELIVERY_DATE THEN 'DELIVERY_DATE' END,
    CASE WHEN cur.DELIVERY_ODOMETER IS DISTINCT FROM prev.DELIVERY_ODOMETER THEN 'DELIVERY_ODOMETER' END,
    CASE WHEN cur.DLR_CODE IS DISTINCT FROM prev.DLR_CODE THEN 'DLR_CODE' END,
    CASE WHEN cur.ENGINE_DESC IS DISTINCT FROM prev.ENGINE_DESC THEN 'ENGINE_DESC' END,
    CASE WHEN cur.EXT_COLOR_DESC IS DISTINCT FROM prev.EXT_COLOR_DESC THEN 'EXT_COLOR_DESC' END,
    CASE WHEN cur.FINANCE_APR IS DISTINCT FROM prev.FINANCE_APR THEN 'FINANCE_APR' END,
    CASE WHEN cur.FI_MGR_FIRST_NAME IS DISTINCT FROM prev.FI_MGR_FIRST_NAME THEN 'FI_MGR_FIRST_NAME' END,
    CASE WHEN cur.FI_MGR_FULL_NAME IS DISTINCT FROM prev.FI_MGR_FULL_NAME THEN 'FI_MGR_FULL_NAME' END,
    CASE WHEN cur.FI_MGR_ID IS DISTINCT FROM prev.FI_MGR_ID THEN 'FI_MGR_ID' END,
    CASE WHEN cur.FI_MGR_LAST_NAME IS DISTINCT FROM prev.FI_MGR_LAST_NAME THEN 'FI_MGR_LAST_NAME' END,
    CASE WHEN cur.FRONTEND_GROSS_PROFIT IS DISTINCT FROM prev.FRONTEND_GROSS_PROFIT THEN 'FRONTEND_GROSS_PROFIT' END,
    CASE WHEN cur.INVENTORY_DATE IS DISTINCT FROM prev.INVENTORY_DATE THEN 'INVENTORY_DATE' END,
    CASE WHEN cur.INVOICE_PRICE IS DISTINCT FROM prev.INVOICE_PRICE THEN 'INVOICE_PRICE' END,
    CASE WHEN cur.LIST_PRICE IS DISTINCT FROM prev.LIST_PRICE THEN 'LIST_PRICE' END,
    CASE WHEN cur.MAKE IS DISTINCT FROM prev.MAKE THEN 'MAKE' END,
    CASE WHEN cur.MODEL IS DISTINCT FROM prev.MODEL THEN 'MODEL' END,
    CASE WHEN cur.MODEL_CODE IS DISTINCT FROM prev.MODEL_CODE THEN 'MODEL_CODE' END,
    CASE WHEN cur.MODEL_YEAR IS DISTINCT FROM prev.MODEL_YEAR THEN 'MODEL_YEAR' END,
    CASE WHEN cur.MONTHLY_PAYMENT IS DISTINCT FROM prev.MONTHLY_PAYMENT THEN 'MONTHLY_PAYMENT' END,
    CASE WHEN cur.PURCHASE_ORDER_DATE IS DISTINCT FROM prev.PURCHASE_ORDER_DATE THEN 'PURCHASE_ORDER_DATE' END,
    CASE WHEN cur.REVERSAL_DATE IS DISTINCT FROM prev.REVERSAL_DATE THEN 'REVERSAL_DATE' END,
    CASE WHEN cur.SALES_MGR_FIRST_NAME IS DISTINCT FROM prev.SALES_MGR_FIRST_NAME THEN 'SALES_MGR_FIRST_NAME' END,
    CASE WHEN cur.SALES_MGR_FULL_NAME IS DISTINCT FROM prev.SALES_MGR_FULL_NAME THEN 'SALES_MGR_FULL_NAME' END,
    CASE WHEN cur.SALES_MGR_ID IS DISTINCT FROM prev.SALES_MGR_ID THEN 'SALES_MGR_ID' END,
    CASE WHEN cur.SALES_MGR_LAST_NAME IS DISTINCT FROM prev.SALES_MGR_LAST_NAME THEN 'SALES_MGR_LAST_NAME' END,
    CASE WHEN cur.SALES_PEOPLE IS DISTINCT FROM prev.SALES_PEOPLE THEN 'SALES_PEOPLE' END,
    CASE WHEN cur.SALE_TYPE IS DISTINCT FROM prev.SALE_TYPE THEN 'SALE_TYPE' END,
    CASE WHEN cur.SER_CONT_COST IS DISTINCT FROM prev.SER_CONT_COST THEN 'SER_CONT_COST' END,
    CASE WHEN cur.SER_CONT_PROVIDER IS DISTINCT FROM prev.SER_CONT_PROVIDER THEN 'SER_CONT_PROVIDER' END,
    CASE WHEN cur.STOCK_NUMBER IS DISTINCT FROM prev.STOCK_NUMBER THEN 'STOCK_NUMBER' END,
    CASE WHEN cur.SVF_FEATURE_DESC IS DISTINCT FROM prev.SVF_FEATURE_DESC THEN 'SVF_FEATURE_DESC' END,
    CASE WHEN cur.TOTAL_FINANCE_AMOUNT IS DISTINCT FROM prev.TOTAL_FINANCE_AMOUNT THEN 'TOTAL_FINANCE_AMOUNT' END,
    CASE WHEN cur.TOTAL_GROSS_PROFIT IS DISTINCT FROM prev.TOTAL_GROSS_PROFIT THEN 'TOTAL_GROSS_PROFIT' END,
    CASE WHEN cur.TOTAL_TAXES IS DISTINCT FROM prev.TOTAL_TAXES THEN 'TOTAL_TAXES' END,
    CASE WHEN cur.TRADE_VEHICLES IS DISTINCT FROM prev.TRADE_VEHICLES THEN 'TRADE_VEHICLES' END,
    CASE WHEN cur.TRANSMISSION_DESC IS DISTINCT FROM prev.TRANSMISSION_DESC THEN 'TRANSMISSION_DESC' END,
    CASE WHEN cur.TRIM_LEVEL IS DISTINCT FROM prev.TRIM_LEVEL THEN 'TRIM_LEVEL' END,
    CASE WHEN cur.TYPE_CODE IS DISTINCT FROM prev.TYPE_CODE THEN 'TYPE_CODE' END,
    CASE WHEN cur.VEHICLE_SALE_PRICE IS DISTINCT FROM prev.VEHICLE_SALE_PRICE THEN 'VEHICLE_SALE_PRICE' END,
    CASE WHEN cur.VIN IS DISTINCT FROM prev.VIN THEN 'VIN' END], lambda x: x IS NOT NULL) AS changed_columns
FROM v cur
JOIN v prev ON prev.DLR_CODE IS NOT DISTINCT FROM cur.DLR_CODE AND prev.DEAL_NUMBER IS NOT DISTINCT FROM cur.DEAL_NUMBER
           AND prev.VIN IS NOT DISTINCT FROM cur.VIN AND prev.version = cur.version - 1
