-- Each dealer employee named in the sales feed, flagged new when the stored sales target lacks them.
WITH f AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE, SALES_PEOPLE, SALES_MGR_ID, FI_MGR_ID FROM vehicle_sales_feed
), people AS (
  SELECT DLR_CODE, unnest(string_split(SALES_PEOPLE, '|')) AS item FROM f WHERE SALES_PEOPLE IS NOT NULL
), ids AS (
  SELECT DLR_CODE, nullif(upper(trim(split_part(item, '~', 1))), '') AS EMP_ID FROM people
  UNION ALL SELECT DLR_CODE, nullif(upper(trim(SALES_MGR_ID)), '') FROM f
  UNION ALL SELECT DLR_CODE, nullif(upper(trim(FI_MGR_ID)), '') FROM f
), e AS (
  SELECT DISTINCT DLR_CODE, EMP_ID FROM ids WHERE EMP_ID IS NOT NULL
), k AS (
  SELECT DISTINCT upper(trim(DLR_CODE)) AS DLR_CODE, upper(trim(EMP_ID)) AS EMP_ID FROM sales_history WHERE EMP_ID IS NOT NULL
)
SELECT e.DLR_CODE, e.EMP_ID, CASE WHEN k.EMP_ID IS NULL THEN 'Y' ELSE 'N' END AS IS_NEW
FROM e LEFT JOIN k ON e.DLR_CODE = k.DLR_CODE AND e.EMP_ID = k.EMP_ID
