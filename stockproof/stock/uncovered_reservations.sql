WITH served AS (
    SELECT movement_id, lot_id, owner_id, m.qty AS reserved_qty,
           greatest(on_hand_qty, 0) + m.qty
               - sum(m.qty) OVER (PARTITION BY lot_id ORDER BY movement_date NULLS LAST, movement_id) AS stock_left
    FROM movements m
    JOIN lots USING (lot_id)
    WHERE movement_type = 26 AND m.qty > 0 AND on_hand_qty IS NOT NULL AND owner_id IN (FROM reservation_owners)
)
SELECT * EXCLUDE (stock_left), greatest(stock_left, 0)::DECIMAL(18, 6) AS covered_qty,
       (reserved_qty - greatest(stock_left, 0))::DECIMAL(18, 6) AS short_qty
FROM served
WHERE stock_left < reserved_qty
