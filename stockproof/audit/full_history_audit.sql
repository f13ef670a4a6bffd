SELECT * EXCLUDE (at_stake), round(abs(coalesce(at_stake, 0)), 2)::DECIMAL(38, 2) AS exposure
FROM (
    SELECT 1 AS check_no, lot_id AS entity_id, lot_date AS finding_date, product_id, lot_id, NULL::BIGINT AS doc_id,
           current_value::DECIMAL(38, 12) - initial_value AS at_stake
    FROM (${drifted_lots})
    UNION ALL
    SELECT 2, movement_id, movement_date, product_id, lot_id,
           (SELECT doc_id FROM doc_lines WHERE line_id = m.owner_id), price_error
    FROM (${mispriced_movements}) m
    UNION ALL
    SELECT 3, line_id, line_date, product_id, NULL, doc_id, net_value FROM (${unposted_lines})
    UNION ALL
    SELECT 4, line_id, line_date, product_id, NULL, doc_id, (moved_amount - net_value)::DECIMAL(38, 12)
    FROM (${unbalanced_lines})
    UNION ALL
    SELECT 5, movement_id, movement_date, product_id, lot_id, NULL, amount FROM (${ownerless_reservations})
)
