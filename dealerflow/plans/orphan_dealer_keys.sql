-- Feed dealer codes without any dealer master row, with row counts per feed.
WITH codes AS (
  SELECT 'vehicle_sales' AS feed, nullif(upper(trim(DLR_CODE)), '') AS c FROM vehicle_sales_feed
  UNION ALL SELECT 'invoice', nullif(upper(trim(DLR_CODE)), '') FROM invoice_feed
  UNION ALL SELECT 'service', nullif(upper(trim(DEALER_CODE)), '') FROM repair_order_feed
  UNION ALL SELECT 'inventory', nullif(upper(trim(DLR_CODE)), '') FROM inventory_feed
  UNION ALL SELECT 'purchases', nullif(upper(trim(DLR_CODE)), '') FROM parts_purchase_feed
), m AS (
  SELECT DISTINCT nullif(upper(trim(DLR_CODE)), '') AS c FROM dealer_master
)
SELECT feed, c AS dealer_code, count(*) AS rows
FROM codes
WHERE c IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.c = codes.c)
GROUP BY feed, c
