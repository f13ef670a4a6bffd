WITH later_lines AS (${edited_lines}), later_movements AS (${movement_changes_merge})
SELECT check_no, entity_id,
       CASE WHEN b.exposure IS NULL THEN 'resolved' WHEN a.exposure IS NULL THEN 'new' ELSE 'open' END AS status,
       if(a.exposure IS NULL, DATE '2024-02-07', DATE '2024-01-30') AS first_seen,
       if(b.exposure IS NULL, DATE '2024-01-30', DATE '2024-02-07') AS last_seen,
       coalesce(b.exposure, a.exposure) AS exposure
FROM (${full_history_audit}) a
FULL JOIN (
    WITH doc_lines AS (FROM later_lines), movements AS (FROM later_movements)
    FROM (${full_history_audit})
) b USING (check_no, entity_id)
