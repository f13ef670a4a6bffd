SELECT *, NULL::BIGINT AS last_change_id FROM movements ANTI JOIN movement_changes USING (movement_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, op), change_id AS last_change_id
FROM (SELECT * FROM movement_changes QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY change_id DESC) = 1)
WHERE op <> 'delete'
