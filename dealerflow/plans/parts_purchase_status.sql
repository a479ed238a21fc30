-- Every purchase summary with its verdict, rule ids and substituted warranty figures.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
         nullif(upper(trim(DPR_PERIOD)), '') AS DPR_PERIOD, nullif(upper(trim(DPR_MATERIAL_GRP5)), '') AS grp,
         TRY_CAST(trim(DPR_PURCHASE_QTY) AS DECIMAL(18,2)) AS pq,
         TRY_CAST(trim(DPR_PURCHASE_AMOUNT) AS DECIMAL(18,2)) AS pa,
         TRY_CAST(trim(DPR_WARRANTY_QTY) AS DECIMAL(18,2)) AS wq,
         TRY_CAST(trim(DPR_WARRANTY_AMOUNT) AS DECIMAL(18,2)) AS wa,
         TRY_CAST(trim(DPR_AUDI_WARRANTY_QTY) AS DECIMAL(18,2)) AS awq,
         TRY_CAST(trim(DPR_AUDI_WARRANTY_AMOUNT) AS DECIMAL(18,2)) AS awa,
         TRY_CAST(trim(DPR_RETURN_QTY) AS DECIMAL(18,2)) AS rq
  FROM parts_purchase_feed
), m AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code, nullif(upper(trim(DLR_NAME)), '') AS name,
         nullif(upper(trim(OEM_CODE)), '') AS oem, nullif(upper(trim(DUAL_DLR_CODE)), '') AS dual,
         nullif(upper(trim(DIVISION_BRAND)), '') AS brand
  FROM dealer_master
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY name NULLS LAST, oem, dual, brand) AS rn FROM m
  ) WHERE rn = 1 AND code IS NOT NULL
), j AS (
  SELECT f.*, d.name, d.oem, d.dual, d.brand FROM f LEFT JOIN d ON f.DLR_CODE = d.code
), r AS (
  SELECT *, list_filter([
    CASE WHEN name IS NULL THEN 'RP01' END,
    CASE WHEN DLR_CODE IS NULL THEN 'RP02' END,
    CASE WHEN pq IS NULL THEN 'RP03' END,
    CASE WHEN wq IS NULL AND awq IS NULL THEN 'RP04' END,
    CASE WHEN rq IS NULL THEN 'RP05' END,
    CASE WHEN pq = 0 AND wq = 0 AND awq = 0 AND rq = 0 THEN 'RP06' END,
    CASE WHEN DLR_CODE IS NULL THEN 'RP07' END,
    CASE WHEN pq = 0 AND pa < 0 THEN 'RP08' END,
    CASE WHEN pq < 0 AND pa = 0 THEN 'RP09' END,
    CASE WHEN pq > 0 AND pa < 0 THEN 'RP10' END,
    CASE WHEN pq < 0 AND pa > 0 THEN 'RP11' END,
    CASE WHEN dual IS NOT NULL AND brand = 'A' THEN 'RP12' END,
    CASE WHEN dual IS NULL AND oem = 'AU' AND grp = 'AU' THEN 'RP13' END], lambda x: x IS NOT NULL) AS ids
  FROM j
)
SELECT src_file, src_line, DLR_CODE, DPR_PERIOD,
       CASE WHEN list_has_any(ids, ['RP12', 'RP13']) THEN awq ELSE wq END AS DPR_WARRANTY_QTY,
       CASE WHEN list_has_any(ids, ['RP12', 'RP13']) THEN awa ELSE wa END AS DPR_WARRANTY_AMOUNT,
       CASE WHEN list_has_any(ids, ['RP01', 'RP02', 'RP03', 'RP04', 'RP05', 'RP06', 'RP07', 'RP08', 'RP09', 'RP10', 'RP11'])
            THEN 'REJECTED' ELSE 'SUCCESS' END AS prc,
       ids AS rule_ids
FROM r
