-- Accepted repair orders (latest per order) merged into the stored service target.
WITH f AS (
  SELECT nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE,
         nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER,
         nullif(upper(trim(RO_CLOSE_DATE)), '') AS RO_CLOSE_DATE,
         nullif(upper(trim(RO_OPEN_DATE)), '') AS RO_OPEN_DATE,
         nullif(upper(trim(CUST_CONTACT_ID)), '') AS CUST_CONTACT_ID,
         nullif(upper(trim(CUST_FIRST_NAME)), '') AS CUST_FIRST_NAME,
         nullif(upper(trim(CUST_LAST_NAME)), '') AS CUST_LAST_NAME,
         nullif(upper(trim(CUST_FULL_NAME)), '') AS CUST_FULL_NAME,
         nullif(upper(trim(CUST_BUS_PERSON_FLAG)), '') AS CUST_BUS_PERSON_FLAG,
         nullif(upper(trim(CUST_STREET_ADDR)), '') AS CUST_STREET_ADDR,
         nullif(upper(trim(CUST_CITY)), '') AS CUST_CITY,
         nullif(upper(trim(CUST_STATE)), '') AS CUST_STATE,
         nullif(upper(trim(CUST_POSTAL_CODE)), '') AS CUST_POSTAL_CODE,
         nullif(upper(trim(CUST_HOME_PHONE_NUM)), '') AS CUST_HOME_PHONE_NUM,
         nullif(upper(trim(CUST_PERS_EMAIL_ADDRESS)), '') AS CUST_PERS_EMAIL_ADDRESS,
         nullif(upper(trim(RO_ODOMETER_IN)), '') AS RO_ODOMETER_IN,
         nullif(upper(trim(RO_DEPARTMENT)), '') AS RO_DEPARTMENT,
         nullif(upper(trim(RO_PAYMENT_METHODS)), '') AS RO_PAYMENT_METHODS,
         nullif(upper(trim(TOTAL_CUST_PARTS_PRICE)), '') AS TOTAL_CUST_PARTS_PRICE,
         nullif(upper(trim(TOTAL_CUST_LABOR_PRICE)), '') AS TOTAL_CUST_LABOR_PRICE,
         nullif(upper(trim(TOTAL_REPAIR_ORDER_PRICE)), '') AS TOTAL_REPAIR_ORDER_PRICE,
         nullif(upper(trim(TOTAL_REPAIR_ORDER_COST)), '') AS TOTAL_REPAIR_ORDER_COST,
         nullif(upper(trim(TOTAL_CUST_PRICE)), '') AS TOTAL_CUST_PRICE,
         nullif(upper(trim(TOTAL_INTL_PRICE)), '') AS TOTAL_INTL_PRICE,
         nullif(upper(trim(TOTAL_WARR_PRICE)), '') AS TOTAL_WARR_PRICE,
         nullif(upper(trim(VEH_VIN)), '') AS VEH_VIN,
         nullif(upper(trim(VEH_MAKE)), '') AS VEH_MAKE,
         nullif(upper(trim(VEH_MODEL)), '') AS VEH_MODEL,
         nullif(upper(trim(VEH_MODEL_YEAR)), '') AS VEH_MODEL_YEAR,
         nullif(upper(trim(RO_ADVISOR_CONTACT_ID)), '') AS RO_ADVISOR_CONTACT_ID,
         nullif(upper(trim(RO_ADVISOR_FULL_NAME)), '') AS RO_ADVISOR_FULL_NAME,
         nullif(upper(trim(OPERATIONS_CLOB)), '') AS OPERATIONS_CLOB,
         src_file, src_line, file_ts
  FROM repair_order_feed
), t AS (
  SELECT f.*, epoch_ms(try_strptime(upper(trim(RO_CLOSE_DATE)), '%d-%b-%Y')) AS close_ms, epoch_ms(try_strptime(upper(trim(RO_OPEN_DATE)), '%d-%b-%Y')) AS open_ms,
         TRY_CAST(trim(TOTAL_REPAIR_ORDER_PRICE) AS DECIMAL(18,2)) AS price, TRY_CAST(trim(TOTAL_REPAIR_ORDER_COST) AS DECIMAL(18,2)) AS cost
  FROM f
), d AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code, min(nullif(upper(trim(DLR_NAME)), '')) AS name FROM dealer_master GROUP BY 1
), h AS (
  SELECT upper(trim(DEALER_CODE)) AS DEALER_CODE, upper(trim(RO_NUMBER)) AS RO_NUMBER, max(RO_CLOSE_DATE) AS ci
  FROM ro_history WHERE DELETED_DATE IS NULL GROUP BY 1, 2
), ok AS (
  SELECT t.* FROM t
  LEFT JOIN d ON t.DEALER_CODE = d.code
  LEFT JOIN h ON t.DEALER_CODE = h.DEALER_CODE AND t.RO_NUMBER = h.RO_NUMBER
  WHERE d.name IS NOT NULL AND t.RO_NUMBER IS NOT NULL AND close_ms IS NOT NULL AND close_ms >= 1356998400000
    AND NOT coalesce(close_ms > h.ci, false) AND open_ms IS NOT NULL AND NOT coalesce(close_ms < open_ms, false)
    AND NOT coalesce(price >= 100000, false) AND NOT coalesce(cost >= 100000, false)
    AND VEH_VIN IS NOT NULL AND length(VEH_VIN) = 17 AND OPERATIONS_CLOB IS NOT NULL
), incoming AS (
  SELECT DEALER_CODE, RO_NUMBER, close_ms AS RO_CLOSE_DATE, price AS TOTAL_REPAIR_ORDER_PRICE FROM (
    SELECT *, row_number() OVER (PARTITION BY DEALER_CODE, RO_NUMBER ORDER BY file_ts DESC, src_file DESC, src_line DESC) AS pick
    FROM ok
  ) WHERE pick = 1
), created AS (
  SELECT DEALER_CODE, RO_NUMBER, CREATED_DATE, CREATED_BY FROM (
    SELECT *, row_number() OVER (PARTITION BY DEALER_CODE, RO_NUMBER ORDER BY CREATED_DATE, CREATED_BY) AS pick
    FROM ro_history
  ) WHERE pick = 1
)
SELECT DEALER_CODE, RO_NUMBER, RO_CLOSE_DATE, TOTAL_REPAIR_ORDER_PRICE, CREATED_BY, CREATED_DATE, UPDATED_BY,
       UPDATED_DATE, DELETED_DATE
FROM ro_history h
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.DEALER_CODE IS NOT DISTINCT FROM h.DEALER_CODE
                                           AND i.RO_NUMBER IS NOT DISTINCT FROM h.RO_NUMBER)
UNION ALL
SELECT i.DEALER_CODE, i.RO_NUMBER, i.RO_CLOSE_DATE, i.TOTAL_REPAIR_ORDER_PRICE,
       coalesce(c.CREATED_BY, 'etl_user'), coalesce(c.CREATED_DATE, 1735776000000), 'etl_user', 1735776000000,
       CAST(NULL AS BIGINT)
FROM incoming i
LEFT JOIN created c ON i.DEALER_CODE IS NOT DISTINCT FROM c.DEALER_CODE AND i.RO_NUMBER IS NOT DISTINCT FROM c.RO_NUMBER
