-- One row per packed operation of every repair order row; orders without operations keep one row.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE,
         nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER, nullif(upper(trim(OPERATIONS_CLOB)), '') AS clob
  FROM repair_order_feed
), ops AS (
  SELECT src_file, src_line, DEALER_CODE, RO_NUMBER, lst, unnest(range(1, len(lst) + 1)) AS op_seq
  FROM (SELECT *, string_split(clob, '|') AS lst FROM f WHERE clob IS NOT NULL)
), p AS (
  SELECT *, string_split(lst[op_seq], '~') AS o FROM ops
)
SELECT src_file, src_line, DEALER_CODE, RO_NUMBER, CAST(op_seq AS INTEGER) AS op_seq,
       nullif(upper(trim(o[1])), '') AS SOPR_OP_CODE, nullif(upper(trim(o[3])), '') AS SOPR_PAYMENT_TYPE,
       TRY_CAST(nullif(upper(trim(o[5])), '') AS DECIMAL(18,2)) AS SOPR_LABOR_PRICE, TRY_CAST(nullif(upper(trim(o[6])), '') AS DECIMAL(18,2)) AS SOPR_PARTS_PRICE,
       TRY_CAST(nullif(upper(trim(o[7])), '') AS DOUBLE) AS SOPR_BILLED_LABOR_HRS, TRY_CAST(nullif(upper(trim(o[8])), '') AS DOUBLE) AS SOPR_ACTUAL_LABOR_HRS,
       'N' AS OPERATIONS_CLOB_IS_NULL
FROM p
UNION ALL
SELECT src_file, src_line, DEALER_CODE, RO_NUMBER, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Y'
FROM f WHERE clob IS NULL
