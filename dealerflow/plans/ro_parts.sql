-- One row per part of each operation of accepted repair orders, with catalog attributes and order flags.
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
