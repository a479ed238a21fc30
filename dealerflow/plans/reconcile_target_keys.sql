-- Accepted repair orders and deals against the distinct keys of their fanned-out targets.
WITH service_status AS (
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
ro_parts_t AS (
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
  ), rows AS (
    SELECT row_number() OVER () AS rid, * FROM ok
  ), ops AS (
    SELECT rid, lst, unnest(range(1, len(lst) + 1)) AS op_seq
    FROM (SELECT rid, string_split(OPERATIONS_CLOB, '|') AS lst FROM rows)
  ), op AS (
    SELECT rid, op_seq, string_split(lst[op_seq], '~') AS o FROM ops
  ), flags AS (
    SELECT op.rid,
           bool_or(nullif(upper(trim(o[3])), '') = 'C' AND r.TOTAL_CUST_PRICE_D > 0) AS c,
           bool_or(nullif(upper(trim(o[3])), '') = 'I' AND r.TOTAL_INTL_PRICE_D <> 0 AND nullif(upper(trim(o[1])), '') IS NOT NULL AND nullif(upper(trim(o[2])), '') IS NOT NULL
                   AND TRY_CAST(nullif(upper(trim(o[6])), '') AS DECIMAL(18,2)) <> 0) AS i,
           bool_or(nullif(upper(trim(o[3])), '') = 'W' AND r.TOTAL_WARR_PRICE_D > 0) AS w
    FROM op JOIN (SELECT rid, TRY_CAST(TOTAL_CUST_PRICE AS DECIMAL(18,2)) AS TOTAL_CUST_PRICE_D,
                         TRY_CAST(TOTAL_INTL_PRICE AS DECIMAL(18,2)) AS TOTAL_INTL_PRICE_D,
                         TRY_CAST(TOTAL_WARR_PRICE AS DECIMAL(18,2)) AS TOTAL_WARR_PRICE_D FROM rows) r USING (rid)
    GROUP BY op.rid
  ), pl AS (
    SELECT rid, op_seq, o[20] AS lst FROM op
  ), pp AS (
    SELECT rid, op_seq, plst, unnest(range(1, len(plst) + 1)) AS part_seq
    FROM (SELECT rid, op_seq, string_split(lst, '^') AS plst FROM pl WHERE length(trim(lst)) > 0)
  ), prt AS (
    SELECT rid, op_seq, part_seq, string_split(plst[part_seq], ';') AS pf FROM pp
    UNION ALL
    SELECT rid, op_seq, NULL, NULL FROM pl WHERE lst IS NULL OR length(trim(lst)) = 0
  ), cat AS (
    SELECT pn, PCAT_CODE FROM (
      SELECT upper(trim(PART_NUMBER)) AS pn, PCAT_CODE,
             row_number() OVER (PARTITION BY upper(trim(PART_NUMBER)) ORDER BY PCAT_CODE NULLS LAST) AS pick
      FROM part_master
    ) WHERE pick = 1
  )
  SELECT r.DEALER_CODE, r.RO_NUMBER, r.src_file, r.src_line, CAST(x.op_seq AS INTEGER) AS op_seq,
         CAST(x.part_seq AS INTEGER) AS part_seq, nullif(upper(trim(x.pf[1])), '') AS SOPT_PART_NUMBER,
         TRY_CAST(trim(x.pf[3]) AS DOUBLE) AS SOPT_QTY, TRY_CAST(trim(x.pf[6]) AS DECIMAL(18,2)) AS SOPT_EXT_PRICE,
         k.PCAT_CODE, pc.PCAT_DESC,
         CASE WHEN coalesce(fl.w, false) THEN 'Y' ELSE 'N' END AS RO_WARRANTY_FLAG,
         CASE WHEN coalesce(fl.i, false) THEN 'Y' ELSE 'N' END AS RO_INTERNAL_FLAG,
         CASE WHEN coalesce(fl.c, false) THEN 'Y' ELSE 'N' END AS RO_CUSTPAY_FLAG
  FROM prt x JOIN rows r USING (rid) LEFT JOIN flags fl USING (rid)
  LEFT JOIN cat k ON nullif(upper(trim(x.pf[1])), '') = k.pn
  LEFT JOIN part_category pc ON k.PCAT_CODE = pc.PCAT_CODE
),
ro_tech_t AS (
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
  ), rows AS (
    SELECT row_number() OVER () AS rid, * FROM ok
  ), ops AS (
    SELECT rid, lst, unnest(range(1, len(lst) + 1)) AS op_seq
    FROM (SELECT rid, string_split(OPERATIONS_CLOB, '|') AS lst FROM rows)
  ), op AS (
    SELECT rid, op_seq, string_split(lst[op_seq], '~') AS o FROM ops
  ), flags AS (
    SELECT op.rid,
           bool_or(nullif(upper(trim(o[3])), '') = 'C' AND r.TOTAL_CUST_PRICE_D > 0) AS c,
           bool_or(nullif(upper(trim(o[3])), '') = 'I' AND r.TOTAL_INTL_PRICE_D <> 0 AND nullif(upper(trim(o[1])), '') IS NOT NULL AND nullif(upper(trim(o[2])), '') IS NOT NULL
                   AND TRY_CAST(nullif(upper(trim(o[6])), '') AS DECIMAL(18,2)) <> 0) AS i,
           bool_or(nullif(upper(trim(o[3])), '') = 'W' AND r.TOTAL_WARR_PRICE_D > 0) AS w
    FROM op JOIN (SELECT rid, TRY_CAST(TOTAL_CUST_PRICE AS DECIMAL(18,2)) AS TOTAL_CUST_PRICE_D,
                         TRY_CAST(TOTAL_INTL_PRICE AS DECIMAL(18,2)) AS TOTAL_INTL_PRICE_D,
                         TRY_CAST(TOTAL_WARR_PRICE AS DECIMAL(18,2)) AS TOTAL_WARR_PRICE_D FROM rows) r USING (rid)
    GROUP BY op.rid
  ), tl AS (
    SELECT rid, op_seq, o[19] AS lst FROM op
  ), tt AS (
    SELECT rid, op_seq, tlst, unnest(range(1, len(tlst) + 1)) AS tech_seq
    FROM (SELECT rid, op_seq, string_split(lst, '^') AS tlst FROM tl WHERE length(trim(lst)) > 0)
  ), techs AS (
    SELECT rid, op_seq, tech_seq, string_split(tlst[tech_seq], ';') AS tf FROM tt
    UNION ALL
    SELECT rid, op_seq, NULL, NULL FROM tl WHERE lst IS NULL OR length(trim(lst)) = 0
  )
  SELECT r.DEALER_CODE, r.RO_NUMBER, r.src_file, r.src_line, CAST(x.op_seq AS INTEGER) AS op_seq,
         CAST(x.tech_seq AS INTEGER) AS tech_seq, nullif(upper(trim(x.tf[1])), '') AS SOT_TECH_ID, nullif(upper(trim(x.tf[4])), '') AS SOT_FULL_NAME,
         TRY_CAST(nullif(upper(trim(x.tf[5])), '') AS DOUBLE) AS SOT_BILLED_HRS, TRY_CAST(nullif(upper(trim(x.tf[6])), '') AS DOUBLE) AS SOT_ACTUAL_HRS,
         CASE WHEN coalesce(fl.w, false) THEN 'Y' ELSE 'N' END AS RO_WARRANTY_FLAG,
         CASE WHEN coalesce(fl.i, false) THEN 'Y' ELSE 'N' END AS RO_INTERNAL_FLAG,
         CASE WHEN coalesce(fl.c, false) THEN 'Y' ELSE 'N' END AS RO_CUSTPAY_FLAG
  FROM techs x JOIN rows r USING (rid) LEFT JOIN flags fl USING (rid)
),
sales_status AS (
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
tx AS (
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
  )
  SELECT DISTINCT t.DLR_CODE, t.DEAL_NUMBER, t.VIN, t.STV_VIN, t.STV_TYPE_CODE, t.STV_MAKE, t.STV_MODEL, t.STV_MODEL_YEAR, t.STV_TRIM_LVL, t.STV_SUBTRIM_LVL, t.STV_EXT_COLOR_DESC, t.STV_BODY_DESC, t.STV_DOOR_CNT, t.STV_TRANSMISSION_DESC, t.STV_ENGINE_DESC, t.STV_MODEL_CODE, t.STV_ALLOWANCE_AMT, t.STV_CASH_VALUE, t.STV_PAYOFF_AMT, t.STV_NET_AMT, e.EMP_ID, e.EMP_TYPE, e.EMP_NAME
  FROM trades t
  JOIN emps e ON t.DLR_CODE IS NOT DISTINCT FROM e.DLR_CODE AND t.DEAL_NUMBER IS NOT DISTINCT FROM e.DEAL_NUMBER
             AND t.VIN = e.VIN
),
ro_ok AS (
  SELECT DISTINCT DEALER_CODE, RO_NUMBER FROM service_status
  WHERE prc = 'SUCCESS' AND DEALER_CODE IS NOT NULL AND RO_NUMBER IS NOT NULL
), deal_ok AS (
  SELECT DISTINCT DLR_CODE, DEAL_NUMBER, VIN FROM sales_status
  WHERE prc = 'SUCCESS' AND DLR_CODE IS NOT NULL AND DEAL_NUMBER IS NOT NULL AND VIN IS NOT NULL
), parts_keys AS (
  SELECT DISTINCT DEALER_CODE, RO_NUMBER FROM ro_parts_t WHERE DEALER_CODE IS NOT NULL AND RO_NUMBER IS NOT NULL
), tech_keys AS (
  SELECT DISTINCT DEALER_CODE, RO_NUMBER FROM ro_tech_t WHERE DEALER_CODE IS NOT NULL AND RO_NUMBER IS NOT NULL
), tx_keys AS (
  SELECT DISTINCT DLR_CODE, DEAL_NUMBER, VIN FROM tx
  WHERE DLR_CODE IS NOT NULL AND DEAL_NUMBER IS NOT NULL AND VIN IS NOT NULL
)
SELECT 'ro_parts' AS target, (SELECT count(*) FROM ro_ok) AS accepted_keys, (SELECT count(*) FROM parts_keys) AS target_keys,
       (SELECT count(*) FROM (SELECT * FROM ro_ok EXCEPT SELECT * FROM parts_keys)) AS missing_keys,
       (SELECT count(*) FROM (SELECT * FROM parts_keys EXCEPT SELECT * FROM ro_ok)) AS extra_keys
UNION ALL
SELECT 'ro_technicians', (SELECT count(*) FROM ro_ok), (SELECT count(*) FROM tech_keys),
       (SELECT count(*) FROM (SELECT * FROM ro_ok EXCEPT SELECT * FROM tech_keys)),
       (SELECT count(*) FROM (SELECT * FROM tech_keys EXCEPT SELECT * FROM ro_ok))
UNION ALL
SELECT 'sales_transactions', (SELECT count(*) FROM deal_ok), (SELECT count(*) FROM tx_keys),
       (SELECT count(*) FROM (SELECT * FROM deal_ok EXCEPT SELECT * FROM tx_keys)),
       (SELECT count(*) FROM (SELECT * FROM tx_keys EXCEPT SELECT * FROM deal_ok))
