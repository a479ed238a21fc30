-- Every stock line matched to the catalog, with its verdict and rule ids.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
         nullif(upper(trim(DLI_PART_NUMBER)), '') AS dli, TRY_CAST(trim(DLI_QTY_ONHAND) AS DOUBLE) AS qty
  FROM inventory_feed
), c AS (
  SELECT DISTINCT upper(trim(PART_NUMBER)) AS pn FROM part_master
), j AS (
  SELECT f.*, c.pn FROM f LEFT JOIN c ON regexp_replace(f.dli, '[-" ]', '', 'g') = c.pn
), r AS (
  SELECT *, list_filter([
    CASE WHEN pn IS NULL THEN 'RN01' END,
    CASE WHEN dli IS NULL AND pn IS NULL THEN 'RN03' END,
    CASE WHEN dli IS NOT NULL AND pn IS NULL THEN 'RN04' END,
    CASE WHEN pn IS NOT NULL AND qty IS NULL AND src_line <> 1 THEN 'RN05' END,
    CASE WHEN pn IS NOT NULL AND qty = 0 AND src_line <> 1 THEN 'RN06' END,
    CASE WHEN src_line > 1 AND pn IS NULL THEN 'RN07' END,
    CASE WHEN src_line > 1 AND pn IS NULL AND dli IS NULL THEN 'RN08' END,
    CASE WHEN src_line > 1 AND pn IS NULL AND dli IS NOT NULL THEN 'RN09' END], lambda x: x IS NOT NULL) AS ids
  FROM j
)
SELECT src_file, src_line, DLR_CODE, dli AS DLI_PART_NUMBER, pn AS PART_NUMBER, qty AS DLI_QTY_ONHAND,
       CASE WHEN list_has_any(ids, ['RN03', 'RN05', 'RN06', 'RN08']) THEN 'REJECTED' ELSE 'SUCCESS' END AS prc,
       ids AS rule_ids
FROM r
