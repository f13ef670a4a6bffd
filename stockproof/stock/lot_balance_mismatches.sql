SELECT lot_id, moved_qty, moved_value, on_hand_qty - moved_qty AS qty_gap, current_value - moved_value AS value_gap,
       coalesce(round(moved_qty, 3) <> round(on_hand_qty, 3), false) AS qty_differs,
       coalesce(round(moved_value, 2) <> round(current_value, 2), false) AS value_differs
FROM lots l, LATERAL (
    SELECT coalesce(sum(m.qty), 0) AS moved_qty, coalesce(sum(m.amount), 0) AS moved_value
    FROM (${stock_movements}) m
    WHERE m.lot_id = l.lot_id
)
WHERE qty_differs OR value_differs
