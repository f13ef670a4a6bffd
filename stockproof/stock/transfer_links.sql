SELECT taken.lot_id AS source, filled.lot_id AS target, sum(-taken.qty) AS weight
FROM (${stock_movements}) taken
JOIN (SELECT DISTINCT owner_id, lot_id FROM (${stock_movements}) WHERE qty > 0) filled USING (owner_id)
WHERE taken.qty < 0 AND taken.lot_id <> filled.lot_id
GROUP BY ALL
