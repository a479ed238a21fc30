-- Latest undeleted stored close date of the same repair order, per feed row.
WITH f AS (
  SELECT src_file, src_line, nullif(upper(trim(DEALER_CODE)), '') AS DEALER_CODE,
         nullif(upper(trim(RO_NUMBER)), '') AS RO_NUMBER
  FROM repair_order_feed
), h AS (
  SELECT upper(trim(DEALER_CODE)) AS DEALER_CODE, upper(trim(RO_NUMBER)) AS RO_NUMBER, max(RO_CLOSE_DATE) AS m
  FROM ro_history
  WHERE DELETED_DATE IS NULL
  GROUP BY 1, 2
)
SELECT f.src_file, f.src_line, f.DEALER_CODE, f.RO_NUMBER, h.DEALER_CODE AS CI_DEALER_CODE,
       h.RO_NUMBER AS CI_RO_NUMBER, h.m AS CI_RO_CLOSE_DATE
FROM f LEFT JOIN h ON f.DEALER_CODE = h.DEALER_CODE AND f.RO_NUMBER = h.RO_NUMBER
