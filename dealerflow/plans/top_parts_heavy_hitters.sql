-- Catalog parts holding at least 1% of the invoice lines that resolve to a catalog part.
WITH lines AS (
  SELECT nullif(upper(trim(ITM_PART_NUMBER)), '') AS p, nullif(upper(trim(ITM_PART_NUMBER_DMS)), '') AS dms
  FROM invoice_feed
), cands AS (
  SELECT *, regexp_replace(p, '[-" ]', '', 'g') AS c1 FROM lines
), cands2 AS (
  SELECT *, regexp_replace(regexp_replace(c1, '^(DT|PK)', ''), 'DSP$', '') AS c2 FROM cands
), cat AS (
  SELECT DISTINCT upper(trim(PART_NUMBER)) AS pn FROM part_master
), resolved AS (
  SELECT CASE WHEN c1 IN (SELECT pn FROM cat) THEN c1 WHEN c2 IN (SELECT pn FROM cat) THEN c2
              WHEN dms IN (SELECT pn FROM cat) THEN dms END AS PART_NUMBER
  FROM cands2
), counted AS (
  SELECT PART_NUMBER, count(*) AS est_lines FROM resolved WHERE PART_NUMBER IS NOT NULL GROUP BY 1
), total AS (
  SELECT sum(est_lines) AS n FROM counted
)
SELECT PART_NUMBER, est_lines, est_lines / n AS share
FROM counted, total
WHERE est_lines >= n * 0.01
