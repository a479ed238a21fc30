-- Customer number per invoice line: the sent one, else one derived from dealer and billing identity.
WITH c AS (
  SELECT src_file, src_line,
         nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE, nullif(upper(trim(CUST_NUMBER)), '') AS CUST_NUMBER,
         nullif(upper(trim(BILL_FULL_NAME)), '') AS n, nullif(upper(trim(BILL_ADDRESS)), '') AS a,
         nullif(upper(trim(BILL_CITY)), '') AS ci, nullif(upper(trim(BILL_STATE)), '') AS s,
         nullif(upper(trim(BILL_BUS_PHONE)), '') AS p
  FROM invoice_feed
)
SELECT src_file, src_line, DLR_CODE,
       CASE WHEN CUST_NUMBER IS NOT NULL THEN CUST_NUMBER
            WHEN n IS NULL AND a IS NULL AND ci IS NULL AND s IS NULL AND p IS NULL THEN 'PAIQ00' || coalesce(DLR_CODE, '')
            ELSE 'PAIQX' || upper(md5(concat_ws('|', coalesce(DLR_CODE, ''), coalesce(n, ''), coalesce(a, ''),
                                                 coalesce(ci, ''), coalesce(s, ''), coalesce(p, ''))))
       END AS CUST_NUMBER,
       CUST_NUMBER IS NULL AS assigned
FROM c
