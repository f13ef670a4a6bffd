SELECT movement_id, 2 AS check_no, lot_id, lot_code, movement_date, amount::DOUBLE / qty::DOUBLE AS movement_price
FROM (${mispriced_movements})
UNION ALL
SELECT movement_id, 5, lot_id, lot_code, movement_date, NULL
FROM (${ownerless_reservations})
LEFT JOIN lots USING (lot_id)
