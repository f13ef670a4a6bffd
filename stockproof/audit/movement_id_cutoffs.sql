SELECT as_of, cutoff_line_id,
       coalesce(min(movement_id), 0) AS cutoff_movement_id,
       coalesce(min(movement_id), 0) <> 0 AS found
FROM (${line_id_cutoffs})
LEFT JOIN (${stock_movements}) ON owner_id = cutoff_line_id
GROUP BY as_of, cutoff_line_id
