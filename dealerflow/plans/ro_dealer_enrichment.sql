-- Dealer master attributes for every repair order row, and the express-service class.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE,
         epoch_ms(try_strptime(upper(trim(RO_CLOSE_DATE)), '%d-%b-%Y')) AS close_ms, OPERATIONS_CLOB
  FROM repair_order_feed
), d AS (
  SELECT * FROM (
    SELECT nullif(upper(trim(DLR_CODE)), '') AS code, DLR_NAME, RGN_CODE, AREA_CODE, OEM_CODE, DLR_ACTUAL_STATUS_CODE,
           DLR_EXPRESS_DLR_FLAG, DLR_EXPRESS_SCHEDULED_DATE,
           row_number() OVER (PARTITION BY nullif(upper(trim(DLR_CODE)), '')
                              ORDER BY DLR_NAME NULLS LAST, RGN_CODE, AREA_CODE, OEM_CODE, DLR_ACTUAL_STATUS_CODE,
                                       DLR_EXPRESS_SCHEDULED_DATE, DLR_EXPRESS_DLR_FLAG) AS pick
    FROM dealer_master
  ) WHERE pick = 1 AND code IS NOT NULL
)
SELECT f.src_file, f.src_line, f.DEALER_CODE, d.DLR_NAME, d.RGN_CODE, d.AREA_CODE, d.OEM_CODE, d.DLR_ACTUAL_STATUS_CODE,
       d.DLR_EXPRESS_DLR_FLAG, d.DLR_EXPRESS_SCHEDULED_DATE,
       CASE WHEN d.DLR_EXPRESS_DLR_FLAG = 'Y' AND d.DLR_EXPRESS_SCHEDULED_DATE <= f.close_ms
                 AND len(list_filter(string_split(f.OPERATIONS_CLOB, '|'),
                                     lambda x: contains(upper(split_part(x, '~', 1)), 'SXINSP'))) > 0
            THEN 'EXP' END AS RO_CLASS_TYPE
FROM f LEFT JOIN d ON f.DEALER_CODE = d.code
