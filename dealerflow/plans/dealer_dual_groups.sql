-- Groups of dealer codes linked through dual dealer codes.
WITH RECURSIVE dm AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code, nullif(upper(trim(DUAL_DLR_CODE)), '') AS dual FROM dealer_master
), nodes AS (
  SELECT code AS n FROM dm WHERE code IS NOT NULL
  UNION
  SELECT dual FROM dm WHERE dual IS NOT NULL
), edges AS (
  SELECT code AS a, dual AS b FROM dm WHERE code IS NOT NULL AND dual IS NOT NULL
  UNION
  SELECT dual, code FROM dm WHERE code IS NOT NULL AND dual IS NOT NULL
), reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, edges.b FROM reach JOIN edges ON reach.r = edges.a
), groups AS (
  SELECT n, min(r) AS group_id FROM reach GROUP BY n
)
SELECT g.n AS dealer_code, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS group_size,
       g.n IN (SELECT code FROM dm WHERE code IS NOT NULL) AS in_master
FROM groups g
