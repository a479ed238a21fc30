-- Rows delivered long after their business date, per feed and dealer.
WITH r AS (
  SELECT 'invoice' AS feed, nullif(upper(trim(DLR_CODE)), '') AS dealer_code,
         CAST(try_strptime(upper(trim(INV_CLOSE_DATE)), '%d-%b-%Y') AS DATE) AS d, file_ts
  FROM invoice_feed
  UNION ALL
  SELECT 'service', nullif(upper(trim(DEALER_CODE)), ''),
         CAST(try_strptime(upper(trim(RO_CLOSE_DATE)), '%d-%b-%Y') AS DATE), file_ts
  FROM repair_order_feed
), l AS (
  SELECT feed, dealer_code, date_diff('day', d, CAST(timezone('UTC', file_ts) AS DATE)) AS lag_days FROM r
)
SELECT feed, dealer_code, count(*) AS rows, count(lag_days) AS dated_rows,
       count(*) FILTER (WHERE lag_days > 30) AS late_rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l
GROUP BY feed, dealer_code
