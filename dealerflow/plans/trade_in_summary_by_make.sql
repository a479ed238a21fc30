-- Trade-ins of latest deal versions by make: count, allowance total and average, payoff total.
WITH tv AS (
WITH k AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE, nullif(upper(trim(DEAL_NUMBER)), '') AS DEAL_NUMBER,
         nullif(upper(trim(VIN)), '') AS VIN, TRADE_VEHICLES, src_file, src_line, file_ts
  FROM vehicle_sales_feed
), l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY DLR_CODE, DEAL_NUMBER, VIN ORDER BY file_ts DESC, src_file DESC, src_line DESC) AS rn
    FROM k
  ) WHERE rn = 1
), items AS (
  SELECT DISTINCT DLR_CODE, DEAL_NUMBER, VIN, item FROM (
    SELECT DLR_CODE, DEAL_NUMBER, VIN, unnest(string_split(TRADE_VEHICLES, '|')) AS item FROM l WHERE TRADE_VEHICLES IS NOT NULL
  ) WHERE length(trim(item)) > 0
)
SELECT DLR_CODE, DEAL_NUMBER, VIN,
       nullif(upper(trim(split_part(item, '~', 1))), '') AS STV_VIN,
       nullif(upper(trim(split_part(item, '~', 3))), '') AS STV_MAKE,
       TRY_CAST(CASE WHEN trim(split_part(item, '~', 14)) LIKE '%-' THEN '-' || regexp_replace(trim(split_part(item, '~', 14)), '-$', '') ELSE trim(split_part(item, '~', 14)) END AS DECIMAL(18,2)) AS STV_ALLOWANCE_AMT,
       TRY_CAST(CASE WHEN trim(split_part(item, '~', 15)) LIKE '%-' THEN '-' || regexp_replace(trim(split_part(item, '~', 15)), '-$', '') ELSE trim(split_part(item, '~', 15)) END AS DECIMAL(18,2)) AS STV_CASH_VALUE,
       TRY_CAST(CASE WHEN trim(split_part(item, '~', 16)) LIKE '%-' THEN '-' || regexp_replace(trim(split_part(item, '~', 16)), '-$', '') ELSE trim(split_part(item, '~', 16)) END AS DECIMAL(18,2)) AS STV_PAYOFF_AMT,
       TRY_CAST(CASE WHEN trim(split_part(item, '~', 17)) LIKE '%-' THEN '-' || regexp_replace(trim(split_part(item, '~', 17)), '-$', '') ELSE trim(split_part(item, '~', 17)) END AS DECIMAL(18,2)) AS STV_NET_AMT
FROM items
)
SELECT STV_MAKE, count(*) AS trade_ins, CAST(sum(STV_ALLOWANCE_AMT) AS DECIMAL(28,2)) AS allowance,
       avg(CAST(STV_ALLOWANCE_AMT AS DOUBLE)) AS avg_allowance, CAST(sum(STV_PAYOFF_AMT) AS DECIMAL(28,2)) AS payoff
FROM tv GROUP BY STV_MAKE
