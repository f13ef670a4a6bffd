SELECT m.*, l.unit_price AS lot_price, l.lot_code, l.lot_date, l.warehouse_id,
       m.amount - m.qty::DECIMAL(19, 6) * l.unit_price AS price_error
FROM (${stock_movements}) m
JOIN lots l ON l.lot_id = m.lot_id
