-- Customer-pay, internal and warranty flags of each repair order row, rolled up from its operations.
WITH f AS (
  SELECT row_number() OVER () AS rid, src_file, src_line, nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE,
         nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER, nullif(upper(trim(OPERATIONS_CLOB)), '') AS clob,
         TRY_CAST(trim(TOTAL_CUST_PRICE) AS DECIMAL(18,2)) AS cust, TRY_CAST(trim(TOTAL_INTL_PRICE) AS DECIMAL(18,2)) AS intl,
         TRY_CAST(trim(TOTAL_WARR_PRICE) AS DECIMAL(18,2)) AS warr
  FROM repair_order_feed
), ops AS (
  SELECT rid, cust, intl, warr, string_split(unnest(string_split(clob, '|')), '~') AS o FROM f WHERE clob IS NOT NULL
), flags AS (
  SELECT rid, count(*) AS n,
         bool_or(nullif(upper(trim(o[3])), '') = 'C' AND cust > 0) AS c,
         bool_or(nullif(upper(trim(o[3])), '') = 'I' AND intl <> 0 AND nullif(upper(trim(o[1])), '') IS NOT NULL AND nullif(upper(trim(o[2])), '') IS NOT NULL
                 AND TRY_CAST(nullif(upper(trim(o[6])), '') AS DECIMAL(18,2)) <> 0) AS i,
         bool_or(nullif(upper(trim(o[3])), '') = 'W' AND warr > 0) AS w
  FROM ops GROUP BY rid
)
SELECT src_file, src_line, DEALER_CODE, RO_NUMBER, CAST(coalesce(n, 0) AS INTEGER) AS operations,
       CASE WHEN coalesce(c, false) THEN 'Y' ELSE 'N' END AS RO_CUSTPAY_FLAG,
       CASE WHEN coalesce(i, false) THEN 'Y' ELSE 'N' END AS RO_INTERNAL_FLAG,
       CASE WHEN coalesce(w, false) THEN 'Y' ELSE 'N' END AS RO_WARRANTY_FLAG
FROM f LEFT JOIN flags USING (rid)
