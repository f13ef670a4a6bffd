WITH history AS (${lot_price_history}), placed AS (
    SELECT *, (
        SELECT coalesce(max(version), 1)
        FROM history h
        WHERE h.lot_id = m.lot_id AND (h.valid_from, h.movement_id) <= (m.movement_date, m.movement_id)
    ) AS version_then
    FROM (${mispriced_movements}) m
)
SELECT m.movement_id, m.lot_id, h.version, h.price AS price_in_force,
       CASE WHEN m.lot_id NOT IN (SELECT lot_id FROM history WHERE is_correction) THEN 'uncorrected'
            WHEN abs(amount - qty * h.price) <= 0.2 * abs(qty::DECIMAL(19, 6)) THEN 'explained'
            ELSE 'unexplained' END AS verdict
FROM placed m
LEFT JOIN history h ON h.lot_id = m.lot_id AND h.version = m.version_then AND m.movement_date IS NOT NULL
