-- Customer records of sales, invoices and service grouped transitively through shared phones and e-mails.
WITH RECURSIVE recs AS (
  SELECT 'VS:' || nullif(upper(trim(BUYER_ID)), '') AS rid, BUYER_HOME_PHONE_NUM AS ph, BUYER_EMAIL_ADDRESS AS em
  FROM vehicle_sales_feed
  UNION ALL
  SELECT 'INV:' || nullif(upper(trim(DLR_CODE)), '') || ':' || nullif(upper(trim(CUST_NUMBER)), ''), BILL_BUS_PHONE, BILL_EMAIL
  FROM invoice_feed
  UNION ALL
  SELECT 'RO:' || nullif(upper(trim(CUST_CONTACT_ID)), ''), CUST_HOME_PHONE_NUM, CUST_PERS_EMAIL_ADDRESS
  FROM repair_order_feed
), contacts AS (
  SELECT DISTINCT rid, c FROM (
    SELECT rid, CASE WHEN length(regexp_replace(ph, '[^0-9]', '', 'g')) >= 7
                     THEN 'P:' || regexp_replace(ph, '[^0-9]', '', 'g') END AS c
    FROM recs
    UNION ALL
    SELECT rid, CASE WHEN contains(trim(em), '@') THEN 'E:' || lower(trim(em)) END FROM recs
  ) WHERE rid IS NOT NULL AND c IS NOT NULL
), records AS (
  SELECT DISTINCT rid FROM recs WHERE rid IS NOT NULL
), edges AS (
  SELECT rid AS a, '#' || c AS b FROM contacts
  UNION
  SELECT '#' || c, rid FROM contacts
), reach(n, r) AS (
  SELECT rid, rid FROM records
  UNION
  SELECT reach.n, edges.b FROM reach JOIN edges ON reach.r = edges.a
), clusters AS (
  SELECT reach.n, min(reach.r) AS cluster_id
  FROM reach JOIN records ON reach.r = records.rid
  GROUP BY reach.n
)
SELECT n AS record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
