-- Audit-stamp defects of the three stored targets.
SELECT 'sales_history' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE UPDATED_DATE < CREATED_DATE) AS updated_before_created,
       count(*) FILTER (WHERE DELETED_DATE < UPDATED_DATE) AS deleted_before_updated,
       count(*) FILTER (WHERE (DELETED_BY IS NULL) <> (DELETED_DATE IS NULL)) AS half_deleted,
       count(*) FILTER (WHERE DELETED_DATE IS NOT NULL) AS deleted,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_history)) AS exact_repeats
FROM sales_history
UNION ALL
SELECT 'invoice_history', count(*),
       count(*) FILTER (WHERE UPDATED_DATE < CREATED_DATE),
       count(*) FILTER (WHERE DELETED_DATE < UPDATED_DATE),
       count(*) FILTER (WHERE (DELETED_BY IS NULL) <> (DELETED_DATE IS NULL)),
       count(*) FILTER (WHERE DELETED_DATE IS NOT NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_history))
FROM invoice_history
UNION ALL
SELECT 'ro_history', count(*),
       count(*) FILTER (WHERE UPDATED_DATE < CREATED_DATE),
       count(*) FILTER (WHERE DELETED_DATE < UPDATED_DATE),
       count(*) FILTER (WHERE (DELETED_BY IS NULL) <> (DELETED_DATE IS NULL)),
       count(*) FILTER (WHERE DELETED_DATE IS NOT NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ro_history))
FROM ro_history
