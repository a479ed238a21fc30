WITH runs AS (
  SELECT feed, run_id, count(*) AS n, lag(run_id) OVER w AS prev_run_id, lag(count(*)) OVER w AS prev_n
  FROM stored_status GROUP BY feed, run_id WINDOW w AS (PARTITION BY feed ORDER BY run_id)
), rules AS (
  SELECT DISTINCT feed, unnest(rule_ids) AS rule_id FROM stored_status
), counted AS (
  SELECT r.feed, r.run_id, u.rule_id, r.prev_run_id,
         (SELECT count(*) FROM stored_status s WHERE s.feed = r.feed AND s.run_id = r.run_id AND list_contains(s.rule_ids, u.rule_id)) AS hits,
         r.n AS run_rows,
         (SELECT count(*) FROM stored_status s WHERE s.feed = r.feed AND s.run_id = r.prev_run_id AND list_contains(s.rule_ids, u.rule_id)) AS prev_hits,
         r.prev_n AS prev_rows
  FROM runs r JOIN rules u ON r.feed = u.feed WHERE r.prev_run_id IS NOT NULL AND u.rule_id IS NOT NULL
)
SELECT *, hits / run_rows - prev_hits / prev_rows AS share_change,
       CASE WHEN prev_hits = 0 THEN 'new' WHEN hits = 0 THEN 'gone' ELSE 'kept' END AS change
FROM counted WHERE hits > 0 OR prev_hits > 0
