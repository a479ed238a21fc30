-- Stored status rows whose unknown-dealer rule no longer agrees with the dealer master.
WITH named AS (
  SELECT DISTINCT upper(trim(DLR_CODE)) AS code FROM dealer_master WHERE trim(DLR_CODE) <> '' AND trim(DLR_NAME) <> ''
), s AS (
  SELECT *, CASE feed WHEN 'vehicle_sales' THEN 'RV05' WHEN 'invoice' THEN 'RI07' WHEN 'service' THEN 'RS01' WHEN 'parts_purchase' THEN 'RP01' END AS rule,
         coalesce(upper(trim(DLR_CODE)) IN (SELECT code FROM named), false) AS known,
         list_filter(coalesce(rule_ids, []), lambda x: x IS NOT NULL) AS ids
  FROM stored_status
), n AS (
  SELECT *, list_sort(list_distinct(CASE WHEN known THEN list_filter(ids, lambda x: x <> rule) ELSE list_append(ids, rule) END)) AS new_ids
  FROM s WHERE rule IS NOT NULL AND list_contains(ids, rule) = known
)
SELECT run_id, feed, src_file, src_line, DLR_CODE, prc AS old_prc,
       CASE WHEN len(list_filter(new_ids, lambda x: regexp_full_match(x, 'RV0[1-6]|RI0[1-79]|RI1[4-9]|RI2[01]|RI37|RI43|RS0[1-9]|RS1[0-2]|RS20|RP0[1-9]|RP1[01]'))) > 0
            THEN 'REJECTED' ELSE 'SUCCESS' END AS new_prc,
       new_ids AS new_rule_ids
FROM n
