-- Each distinct dealer part number pair resolved against the catalog in three steps.
WITH pairs AS (
  SELECT nullif(upper(trim(ITM_PART_NUMBER)), '') AS ITM_PART_NUMBER,
         nullif(upper(trim(ITM_PART_NUMBER_DMS)), '') AS ITM_PART_NUMBER_DMS, count(*) AS lines
  FROM invoice_feed GROUP BY 1, 2
), cands AS (
  SELECT *, regexp_replace(ITM_PART_NUMBER, '[-" ]', '', 'g') AS c1 FROM pairs
), cands2 AS (
  SELECT *, regexp_replace(regexp_replace(c1, '^(DT|PK)', ''), 'DSP$', '') AS c2 FROM cands
), cat AS (
  SELECT DISTINCT upper(trim(PART_NUMBER)) AS pn FROM part_master
), m AS (
  SELECT ITM_PART_NUMBER, ITM_PART_NUMBER_DMS, lines,
         CASE WHEN c1 IN (SELECT pn FROM cat) THEN 1
              WHEN c2 IN (SELECT pn FROM cat) THEN 2
              WHEN ITM_PART_NUMBER_DMS IN (SELECT pn FROM cat) THEN 3 END AS match_step,
         c1, c2
  FROM cands2
)
SELECT ITM_PART_NUMBER, ITM_PART_NUMBER_DMS,
       CASE match_step WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN ITM_PART_NUMBER_DMS END AS PART_NUMBER,
       CAST(match_step AS INTEGER) AS match_step,
       CASE WHEN match_step IS NULL THEN 'N' ELSE 'Y' END AS ITM_OEM_SALE_FLAG, lines
FROM m
