-- Nulls and values outside the allowed set, per invoice flag column.
WITH v AS (
  SELECT 'INV_RET_WHOLE_FLAG' AS column_name, nullif(upper(trim(INV_RET_WHOLE_FLAG)), '') AS x,
         ['R', 'W'] AS allowed FROM invoice_feed
  UNION ALL SELECT 'BILL_BUS_PERSON_FLAG', nullif(upper(trim(BILL_BUS_PERSON_FLAG)), ''), ['0', '1'] FROM invoice_feed
  UNION ALL SELECT 'ITM_OEM_SALE_FLAG', nullif(upper(trim(ITM_OEM_SALE_FLAG)), ''), ['Y', 'N'] FROM invoice_feed
  UNION ALL SELECT 'TRANS_TYPE', nullif(upper(trim(TRANS_TYPE)), ''),
         ['REPAIRORDER', 'POINTOFSALE', 'BACKORDER', 'CREDIT', 'RETURN', 'REPAIRINTERNAL', 'INTERNALPARTS'] FROM invoice_feed
)
SELECT column_name,
       count(*) FILTER (WHERE x IS NULL) AS nulls,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT list_contains(allowed, x)) AS outside,
       count(DISTINCT x) FILTER (WHERE x IS NOT NULL AND NOT list_contains(allowed, x)) AS distinct_outside
FROM v
GROUP BY column_name
