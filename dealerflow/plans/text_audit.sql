-- Text defects per invoice column: lower case, padding, forbidden characters, leftover affixes.
WITH v AS (
  SELECT 'ITM_PART_NUMBER' AS column_name, ITM_PART_NUMBER AS x FROM invoice_feed
  UNION ALL SELECT 'ITM_PART_DESC', ITM_PART_DESC FROM invoice_feed
  UNION ALL SELECT 'BILL_FULL_NAME', BILL_FULL_NAME FROM invoice_feed
  UNION ALL SELECT 'BILL_EMAIL', BILL_EMAIL FROM invoice_feed
  UNION ALL SELECT 'TRANS_TYPE', TRANS_TYPE FROM invoice_feed
)
SELECT column_name,
       count(x) AS values,
       count(*) FILTER (WHERE x <> upper(x)) AS lower_case,
       count(*) FILTER (WHERE x <> trim(x)) AS padded,
       count(*) FILTER (WHERE regexp_matches(trim(x), '[-" ]')) AS forbidden,
       count(*) FILTER (WHERE upper(trim(x)) LIKE 'DT%' OR upper(trim(x)) LIKE 'PK%' OR upper(trim(x)) LIKE '%DSP') AS affixed
FROM v
GROUP BY column_name
