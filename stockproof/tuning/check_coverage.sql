WITH outcomes(check_no, outcome) AS (
    SELECT 1, CASE
        WHEN lot_id <= 0 THEN 'id_floor'
        WHEN (round(qty, 3) = round(received_qty, 3) AND round(qty, 3) = round(on_hand_qty, 3)) IS NOT TRUE
            THEN 'touched'
        WHEN lot_id IN (SELECT lot_id FROM (${drifted_lots})) THEN 'finding'
        WHEN initial_value IS NULL OR current_value IS NULL THEN 'unknown'
        ELSE 'sound' END
    FROM lots
    UNION ALL
    SELECT 2, CASE
        WHEN movement_type IS DISTINCT FROM 37 THEN 'type'
        WHEN (movement_date >= DATE '2024-01-27') IS NOT TRUE THEN 'date'
        WHEN (abs(m.qty) > 0.9) IS NOT TRUE THEN 'small_qty'
        WHEN l.lot_id IS NULL THEN 'no_lot'
        WHEN movement_id IN (SELECT movement_id FROM (${mispriced_movements})) THEN 'finding'
        WHEN amount IS NULL OR unit_price IS NULL THEN 'unknown'
        ELSE 'sound' END
    FROM movements m LEFT JOIN lots l ON l.lot_id = m.lot_id
    UNION ALL
    SELECT 3, CASE
        WHEN d.doc_id IS NULL THEN 'no_document'
        WHEN (doc_date >= DATE '2024-01-27') IS NOT TRUE THEN 'date'
        WHEN (doc_subtype <> 0) IS NOT TRUE THEN 'cancelled'
        WHEN (flags & 4096 = 0) IS NOT TRUE THEN 'kit'
        WHEN (abs(qty) > 0.0001 OR abs(unit_price) > 0.001) IS NOT TRUE THEN 'zero_line'
        WHEN movement_count = 0 THEN 'finding'
        ELSE 'sound' END
    FROM (${lines_with_totals}) l LEFT JOIN stock_docs d ON d.doc_id = l.doc_id
    UNION ALL
    SELECT 4, CASE
        WHEN line_id <= (${line_id_cutoff}) THEN 'id_floor'
        WHEN (line_type <> 1) IS NOT TRUE THEN 'type'
        WHEN movement_count = 0 THEN 'no_movements'
        WHEN round(moved_amount, 2) <> round(net_value, 2) THEN 'finding'
        WHEN moved_amount IS NULL OR net_value IS NULL THEN 'unknown'
        ELSE 'sound' END
    FROM (${lines_with_totals})
    UNION ALL
    SELECT 5, CASE
        WHEN movement_type IS DISTINCT FROM 26 THEN 'type'
        WHEN owner_id IN (FROM reservation_owners) THEN 'sound'
        ELSE 'finding' END
    FROM movements
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
