WITH s AS (
  SELECT row_number() OVER () AS id, run_id, nullif(upper(trim(DLR_CODE)), '') AS code,
         unnest([{'c': 'DLR_NAME', 'v': DLR_NAME}, {'c': 'RGN_CODE', 'v': RGN_CODE}, {'c': 'AREA_CODE', 'v': AREA_CODE},
                 {'c': 'OEM_CODE', 'v': OEM_CODE}, {'c': 'DLR_ACTUAL_STATUS_CODE', 'v': DLR_ACTUAL_STATUS_CODE}], recursive := true)
  FROM stored_status
), m AS (
  SELECT nullif(upper(trim(DLR_CODE)), '') AS code,
         unnest([{'c': 'DLR_NAME', 'mv': DLR_NAME}, {'c': 'RGN_CODE', 'mv': RGN_CODE}, {'c': 'AREA_CODE', 'mv': AREA_CODE},
                 {'c': 'OEM_CODE', 'mv': OEM_CODE}, {'c': 'DLR_ACTUAL_STATUS_CODE', 'mv': DLR_ACTUAL_STATUS_CODE}], recursive := true)
  FROM dealer_master
), j AS (
  SELECT s.id, s.run_id, s.c, s.v, count(m.code) > 0 AS known, bool_or(m.code IS NOT NULL AND m.mv IS NOT DISTINCT FROM s.v) AS agrees
  FROM s LEFT JOIN m ON s.code = m.code AND s.c = m.c GROUP BY ALL
)
SELECT run_id, c AS column_name, count(*) FILTER (known) AS matched_rows, count(*) FILTER (known AND NOT agrees) AS differing_rows,
       count(*) FILTER (known AND NOT agrees AND v IS NULL) AS lost_rows, count(*) FILTER (NOT known AND v IS NOT NULL) AS unfounded_rows
FROM j GROUP BY run_id, c
