-- Every repair order row's verdict from the order-level rejection rules.
WITH f AS (
  SELECT src_file, src_line,
         nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE, nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER,
         epoch_ms(try_strptime(upper(trim(RO_CLOSE_DATE)), '%d-%b-%Y')) AS RO_CLOSE_DATE,
         epoch_ms(try_strptime(upper(trim(RO_OPEN_DATE)), '%d-%b-%Y')) AS RO_OPEN_DATE,
         TRY_CAST(trim(TOTAL_REPAIR_ORDER_PRICE) AS DECIMAL(18,2)) AS price,
         TRY_CAST(trim(TOTAL_REPAIR_ORDER_COST) AS DECIMAL(18,2)) AS cost,
         nullif(upper(trim(VEH_VIN)), '') AS vin, nullif(upper(trim(VEH_MAKE)), '') AS make,
         nullif(upper(trim(OPERATIONS_CLOB)), '') AS clob
  FROM repair_order_feed
), d AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code, min(nullif(upper(trim(DLR_NAME)), '')) AS name
  FROM dealer_master GROUP BY 1
), h AS (
  SELECT upper(trim(DEALER_CODE)) AS DEALER_CODE, upper(trim(RO_NUMBER)) AS RO_NUMBER, max(RO_CLOSE_DATE) AS ci
  FROM ro_history WHERE DELETED_DATE IS NULL GROUP BY 1, 2
), j AS (
  SELECT f.*, d.name, h.ci
  FROM f
  LEFT JOIN d ON f.DEALER_CODE = d.code
  LEFT JOIN h ON f.DEALER_CODE = h.DEALER_CODE AND f.RO_NUMBER = h.RO_NUMBER
), r AS (
  SELECT *, list_filter([
    CASE WHEN name IS NULL THEN 'RS01' END,
    CASE WHEN RO_NUMBER IS NULL THEN 'RS02' END,
    CASE WHEN RO_CLOSE_DATE IS NULL THEN 'RS03' END,
    CASE WHEN RO_CLOSE_DATE < 1356998400000 THEN 'RS04' END,
    CASE WHEN RO_CLOSE_DATE > ci THEN 'RS05' END,
    CASE WHEN RO_OPEN_DATE IS NULL THEN 'RS06' END,
    CASE WHEN RO_CLOSE_DATE < RO_OPEN_DATE THEN 'RS07' END,
    CASE WHEN price >= 100000 THEN 'RS08' END,
    CASE WHEN cost >= 100000 THEN 'RS09' END,
    CASE WHEN vin IS NULL THEN 'RS10' END,
    CASE WHEN length(vin) <> 17 THEN 'RS11' END,
    CASE WHEN clob IS NULL THEN 'RS12' END,
    CASE WHEN make <> 'VOLKSWAGEN' AND vin IS NULL THEN 'RS20' END], lambda x: x IS NOT NULL) AS ids
  FROM j
)
SELECT src_file, src_line, DEALER_CODE, RO_NUMBER, RO_CLOSE_DATE, RO_OPEN_DATE, ci AS CI_RO_CLOSE_DATE,
       CASE WHEN len(ids) > 0 THEN 'REJECTED' ELSE 'SUCCESS' END AS prc, ids AS rule_ids
FROM r
