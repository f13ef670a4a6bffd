SELECT * FROM doc_lines ANTI JOIN line_changes USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, op)
FROM (SELECT * FROM line_changes QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1)
WHERE op <> 'delete'
