WITH r AS (
  SELECT run_id, count(*) AS run_rows, count(*) - count(UPDATED_DATE) AS unstamped_rows,
         min(UPDATED_DATE) AS first_stamp, max(UPDATED_DATE) AS last_stamp
  FROM stored_status GROUP BY run_id
)
SELECT *, unstamped_rows = 0 AND first_stamp = last_stamp AS one_stamp,
       first_stamp > lag(last_stamp) OVER (ORDER BY run_id) AS later_than_previous
FROM r
