-- Dealer master coverage of every dealer code the feeds use.
WITH codes AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS c FROM vehicle_sales_feed
  UNION ALL SELECT nullif(upper(trim(DLR_CODE)), '') FROM invoice_feed
  UNION ALL SELECT nullif(upper(trim(DEALER_CODE)), '') FROM repair_order_feed
  UNION ALL SELECT nullif(upper(trim(DLR_CODE)), '') FROM inventory_feed
  UNION ALL SELECT nullif(upper(trim(DLR_CODE)), '') FROM parts_purchase_feed
), used AS (
  SELECT c, count(*) AS feed_rows FROM codes WHERE c IS NOT NULL GROUP BY c
), m AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS c, count(*) AS master_rows,
         count(DISTINCT nullif(upper(trim(DLR_NAME)), '')) AS distinct_names
  FROM dealer_master GROUP BY 1
)
SELECT used.c AS dealer_code, feed_rows, coalesce(master_rows, 0) AS master_rows,
       coalesce(distinct_names, 0) AS distinct_names,
       CASE WHEN coalesce(master_rows, 0) = 0 THEN 'missing'
            WHEN distinct_names > 1 THEN 'conflict'
            WHEN distinct_names = 0 THEN 'no_name'
            ELSE 'ok' END AS verdict
FROM used LEFT JOIN m ON used.c = m.c
