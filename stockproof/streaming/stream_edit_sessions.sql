WITH paused AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY doc_id ORDER BY changed_at) + INTERVAL 30 MINUTES
        AS breaks
    FROM (SELECT DISTINCT * FROM line_changes WHERE doc_id IS NOT NULL)
), grouped AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY doc_id ORDER BY changed_at) AS session FROM paused
)
SELECT doc_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS change_count,
       count(DISTINCT line_id) AS line_count, count(*) FILTER (op = 'delete') AS delete_count,
       bool_or(op = 'insert' AND EXISTS (
           FROM grouped d
           WHERE d.op = 'delete' AND d.change_id < g.change_id
             AND d.doc_id = g.doc_id AND d.session = g.session AND d.line_id = g.line_id
       )) AS reinserted
FROM grouped g
GROUP BY doc_id, session
