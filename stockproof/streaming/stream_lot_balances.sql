SELECT lot_id, count(*) FILTER (movement_type = 37) AS movement_count,
       coalesce(sum(qty) FILTER (movement_type = 37), 0) AS stock_qty,
       coalesce(sum(amount) FILTER (movement_type = 37), 0) AS stock_value,
       coalesce(sum(qty) FILTER (movement_type = 26), 0) AS reserved_qty
FROM (${movement_changes_merge})
WHERE lot_id IS NOT NULL AND movement_type IN (37, 26)
GROUP BY lot_id
