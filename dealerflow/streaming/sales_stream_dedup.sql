-- Final output of the sales de-duplication stream: the first row of each distinct raw content, with its copies.
WITH r AS (
  SELECT src_file, src_line, DLR_CODE, DEAL_NUMBER, VIN,
         row_number() OVER (PARTITION BY DLR_CODE, CONTRACT_TYPE, SALE_TYPE, PURCHASE_ORDER_DATE, CONTRACT_DATE, DELIVERY_DATE, REVERSAL_DATE, INVENTORY_DATE, DEAL_NUMBER, DEAL_STATUS, DEAL_STATUS_DATE, VIN, TYPE_CODE, MAKE, MODEL, MODEL_YEAR, TRIM_LEVEL, EXT_COLOR_DESC, BODY_DESC, BODY_DOOR_CNT, TRANSMISSION_DESC, ENGINE_DESC, SVF_FEATURE_DESC, MODEL_CODE, STOCK_NUMBER, INVOICE_PRICE, COST, LIST_PRICE, VEHICLE_SALE_PRICE, TOTAL_TAXES, TOTAL_GROSS_PROFIT, FRONTEND_GROSS_PROFIT, BACKEND_GROSS_PROFIT, COMMENTS, DELIVERY_ODOMETER, TOTAL_FINANCE_AMOUNT, FINANCE_APR, CONTRACT_TERM, MONTHLY_PAYMENT, BUYER_ID, BUYER_FIRST_NAME, BUYER_LAST_NAME, BUYER_FULL_NAME, BUYER_BIRTH_DATE, BUYER_HOME_ADDR, BUYER_ADDR_CITY, BUYER_ADDR_REGION, BUYER_ADDR_POSTAL_CODE, BUYER_HOME_PHONE_NUM, BUYER_EMAIL_ADDRESS, SALES_MGR_ID, SALES_MGR_FIRST_NAME, SALES_MGR_LAST_NAME, SALES_MGR_FULL_NAME, FI_MGR_ID, FI_MGR_FIRST_NAME, FI_MGR_LAST_NAME, FI_MGR_FULL_NAME, SALES_PEOPLE, TRADE_VEHICLES, SER_CONT_COST, SER_CONT_PROVIDER ORDER BY file_ts, src_file, src_line) AS pick,
         count(*) OVER (PARTITION BY DLR_CODE, CONTRACT_TYPE, SALE_TYPE, PURCHASE_ORDER_DATE, CONTRACT_DATE, DELIVERY_DATE, REVERSAL_DATE, INVENTORY_DATE, DEAL_NUMBER, DEAL_STATUS, DEAL_STATUS_DATE, VIN, TYPE_CODE, MAKE, MODEL, MODEL_YEAR, TRIM_LEVEL, EXT_COLOR_DESC, BODY_DESC, BODY_DOOR_CNT, TRANSMISSION_DESC, ENGINE_DESC, SVF_FEATURE_DESC, MODEL_CODE, STOCK_NUMBER, INVOICE_PRICE, COST, LIST_PRICE, VEHICLE_SALE_PRICE, TOTAL_TAXES, TOTAL_GROSS_PROFIT, FRONTEND_GROSS_PROFIT, BACKEND_GROSS_PROFIT, COMMENTS, DELIVERY_ODOMETER, TOTAL_FINANCE_AMOUNT, FINANCE_APR, CONTRACT_TERM, MONTHLY_PAYMENT, BUYER_ID, BUYER_FIRST_NAME, BUYER_LAST_NAME, BUYER_FULL_NAME, BUYER_BIRTH_DATE, BUYER_HOME_ADDR, BUYER_ADDR_CITY, BUYER_ADDR_REGION, BUYER_ADDR_POSTAL_CODE, BUYER_HOME_PHONE_NUM, BUYER_EMAIL_ADDRESS, SALES_MGR_ID, SALES_MGR_FIRST_NAME, SALES_MGR_LAST_NAME, SALES_MGR_FULL_NAME, FI_MGR_ID, FI_MGR_FIRST_NAME, FI_MGR_LAST_NAME, FI_MGR_FULL_NAME, SALES_PEOPLE, TRADE_VEHICLES, SER_CONT_COST, SER_CONT_PROVIDER) AS copies
  FROM vehicle_sales_feed
)
SELECT src_file, src_line, DLR_CODE, DEAL_NUMBER, VIN, copies FROM r WHERE pick = 1
