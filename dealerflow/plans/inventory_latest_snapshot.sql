-- Latest reported on-hand stock per dealer and catalog part from accepted inventory lines.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DLR_CODE)), '') AS DLR_CODE,
         nullif(upper(trim(DLI_PART_NUMBER)), '') AS dli, TRY_CAST(trim(DLI_QTY_ONHAND) AS DOUBLE) AS qty,
         epoch_ms(try_strptime(upper(trim(DLI_SNAPSHOT_DATE)), '%d-%b-%Y')) AS snap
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
), lines AS (
  SELECT DISTINCT DLR_CODE, pn AS PART_NUMBER, snap, src_file, src_line, qty FROM r
  WHERE NOT list_has_any(ids, ['RN03', 'RN05', 'RN06', 'RN08']) AND pn IS NOT NULL AND snap IS NOT NULL
), per_date AS (
  SELECT DLR_CODE, PART_NUMBER, snap, sum(qty) AS on_hand, count(*) AS lines FROM lines GROUP BY 1, 2, 3
)
SELECT DLR_CODE, PART_NUMBER, snap AS snapshot_date, on_hand, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY DLR_CODE, PART_NUMBER ORDER BY snap DESC) AS pick FROM per_date
) WHERE pick = 1
