SELECT coalesce(min(movement_id), 0) AS cutoff_movement_id, coalesce(min(movement_id), 0) <> 0 AS found
FROM (${stock_movements})
WHERE owner_id = (${line_id_cutoff})
