-- New sales transactions merged into the stored sales target; each re-sent deal keeps only its newest rows.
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
), trade_items AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, unnest(list_distinct(string_split(TRADE_VEHICLES, '|'))) AS item
  FROM deals WHERE TRADE_VEHICLES IS NOT NULL
), trades AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, string_split(item, '~')[1] AS STV_VIN,
         string_split(item, '~')[2] AS STV_TYPE_CODE,
         string_split(item, '~')[3] AS STV_MAKE,
         string_split(item, '~')[4] AS STV_MODEL,
         string_split(item, '~')[5] AS STV_MODEL_YEAR,
         string_split(item, '~')[6] AS STV_TRIM_LVL,
         string_split(item, '~')[7] AS STV_SUBTRIM_LVL,
         string_split(item, '~')[8] AS STV_EXT_COLOR_DESC,
         string_split(item, '~')[9] AS STV_BODY_DESC,
         string_split(item, '~')[10] AS STV_DOOR_CNT,
         string_split(item, '~')[11] AS STV_TRANSMISSION_DESC,
         string_split(item, '~')[12] AS STV_ENGINE_DESC,
         string_split(item, '~')[13] AS STV_MODEL_CODE,
         string_split(item, '~')[14] AS STV_ALLOWANCE_AMT,
         string_split(item, '~')[15] AS STV_CASH_VALUE,
         string_split(item, '~')[16] AS STV_PAYOFF_AMT,
         string_split(item, '~')[17] AS STV_NET_AMT
  FROM trade_items
  UNION ALL
  SELECT DLR_CODE, DEAL_NUMBER, VIN, NULL AS STV_VIN, NULL AS STV_TYPE_CODE, NULL AS STV_MAKE, NULL AS STV_MODEL, NULL AS STV_MODEL_YEAR, NULL AS STV_TRIM_LVL, NULL AS STV_SUBTRIM_LVL, NULL AS STV_EXT_COLOR_DESC, NULL AS STV_BODY_DESC, NULL AS STV_DOOR_CNT, NULL AS STV_TRANSMISSION_DESC, NULL AS STV_ENGINE_DESC, NULL AS STV_MODEL_CODE, NULL AS STV_ALLOWANCE_AMT, NULL AS STV_CASH_VALUE, NULL AS STV_PAYOFF_AMT, NULL AS STV_NET_AMT FROM deals WHERE TRADE_VEHICLES IS NULL
), people AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, string_split(unnest(string_split(SALES_PEOPLE, '|')), '~') AS p
  FROM deals WHERE SALES_PEOPLE IS NOT NULL
), emps AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, p[1] AS EMP_ID,
         CASE WHEN p[1] IS NOT NULL AND p[1] <> '' THEN 'P' END AS EMP_TYPE, p[7] AS EMP_NAME
  FROM people
  UNION ALL SELECT DLR_CODE, DEAL_NUMBER, VIN, NULL, NULL, NULL FROM deals WHERE SALES_PEOPLE IS NULL
  UNION ALL SELECT DLR_CODE, DEAL_NUMBER, VIN, SALES_MGR_ID, 'M', SALES_MGR_FULL_NAME
  FROM deals WHERE length(trim(SALES_MGR_ID)) > 0
  UNION ALL SELECT DLR_CODE, DEAL_NUMBER, VIN, FI_MGR_ID, 'F', FI_MGR_FULL_NAME
  FROM deals WHERE length(trim(FI_MGR_ID)) > 0
), tx AS (
  SELECT DISTINCT t.DLR_CODE, t.DEAL_NUMBER, t.VIN, t.STV_VIN, t.STV_TYPE_CODE, t.STV_MAKE, t.STV_MODEL, t.STV_MODEL_YEAR, t.STV_TRIM_LVL, t.STV_SUBTRIM_LVL, t.STV_EXT_COLOR_DESC, t.STV_BODY_DESC, t.STV_DOOR_CNT, t.STV_TRANSMISSION_DESC, t.STV_ENGINE_DESC, t.STV_MODEL_CODE, t.STV_ALLOWANCE_AMT, t.STV_CASH_VALUE, t.STV_PAYOFF_AMT, t.STV_NET_AMT, e.EMP_ID, e.EMP_TYPE, e.EMP_NAME
FROM trades t
JOIN emps e ON t.DLR_CODE IS NOT DISTINCT FROM e.DLR_CODE AND t.DEAL_NUMBER IS NOT DISTINCT FROM e.DEAL_NUMBER
           AND t.VIN = e.VIN
), incoming AS (
  SELECT tx.DLR_CODE, tx.DEAL_NUMBER, tx.VIN, d.po_ms AS PURCHASE_ORDER_DATE, tx.EMP_ID, tx.EMP_TYPE, tx.EMP_NAME
  FROM tx
  LEFT JOIN deals d ON tx.DLR_CODE IS NOT DISTINCT FROM d.DLR_CODE AND tx.DEAL_NUMBER IS NOT DISTINCT FROM d.DEAL_NUMBER
                   AND tx.VIN = d.VIN
), created AS (
  SELECT DLR_CODE, DEAL_NUMBER, VIN, CREATED_DATE, CREATED_BY FROM (
    SELECT *, row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN ORDER BY CREATED_DATE, CREATED_BY) AS pick
    FROM sales_history
  ) WHERE pick = 1
)
SELECT DLR_CODE, DEAL_NUMBER, VIN, PURCHASE_ORDER_DATE, EMP_ID, EMP_TYPE, EMP_NAME, CREATED_BY, CREATED_DATE,
       UPDATED_BY, UPDATED_DATE, DELETED_DATE
FROM sales_history h
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.DLR_CODE IS NOT DISTINCT FROM h.DLR_CODE
                  AND i.DEAL_NUMBER IS NOT DISTINCT FROM h.DEAL_NUMBER AND i.VIN IS NOT DISTINCT FROM h.VIN)
UNION ALL
SELECT i.DLR_CODE, i.DEAL_NUMBER, i.VIN, i.PURCHASE_ORDER_DATE, i.EMP_ID, i.EMP_TYPE, i.EMP_NAME,
       coalesce(c.CREATED_BY, 'etl_user'), coalesce(c.CREATED_DATE, 1735776000000), 'etl_user', 1735776000000,
       CAST(NULL AS BIGINT)
FROM incoming i
LEFT JOIN created c ON i.DLR_CODE IS NOT DISTINCT FROM c.DLR_CODE AND i.DEAL_NUMBER IS NOT DISTINCT FROM c.DEAL_NUMBER
                   AND i.VIN IS NOT DISTINCT FROM c.VIN
