-- Close date as UTC epoch milliseconds with its year, yyyyMM month and quarter.
WITH d AS (
  SELECT src_file, src_line, INV_CLOSE_DATE, try_strptime(upper(trim(INV_CLOSE_DATE)), '%d-%b-%Y') AS ts
  FROM invoice_feed
)
SELECT src_file, src_line, INV_CLOSE_DATE, epoch_ms(ts) AS INV_CLOSE_DATE_MS, CAST(year(ts) AS INTEGER) AS YEAR,
       strftime(ts, '%Y%m') AS YEARMONTH, CAST(quarter(ts) AS INTEGER) AS YEARQTR
FROM d
