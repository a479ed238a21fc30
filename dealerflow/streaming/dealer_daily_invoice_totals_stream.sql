-- Final per-dealer totals of invoice lines and net price per UTC delivery day.
SELECT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE, CAST(timezone('UTC', file_ts) AS DATE) AS delivery_day,
       count(*) AS lines, CAST(sum(TRY_CAST(trim(ITM_NET_PRICE) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS net_price
FROM invoice_feed
GROUP BY 1, 2
