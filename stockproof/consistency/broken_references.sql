WITH broken(reference, child_id, parent_table, missing_id) AS (
    SELECT 'doc_lines.doc_id', line_id, 'stock_docs', doc_id FROM doc_lines ANTI JOIN stock_docs USING (doc_id)
    UNION ALL
    SELECT 'doc_lines.product_id', line_id, 'products', product_id FROM doc_lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'lots.product_id', lot_id, 'products', product_id FROM lots ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'lots.warehouse_id', lot_id, 'warehouses', warehouse_id FROM lots ANTI JOIN warehouses USING (warehouse_id)
    UNION ALL
    SELECT 'movements.product_id', movement_id, 'products', product_id
    FROM movements ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'movements.lot_id', movement_id, 'lots', lot_id FROM movements ANTI JOIN lots USING (lot_id)
    UNION ALL
    SELECT 'movements.owner_id', movement_id, 'doc_lines', owner_id
    FROM (${stock_movements}) ANTI JOIN doc_lines ON line_id = owner_id
    UNION ALL
    SELECT 'movements.owner_id', movement_id, 'reservation_owners', owner_id FROM (${ownerless_reservations})
)
SELECT *, count(*) OVER (PARTITION BY reference, parent_table, missing_id) AS orphan_count FROM broken
