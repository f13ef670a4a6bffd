WITH stock AS (${stock_movements})
SELECT 'document_without_lines' AS kind, doc_id AS row_id, doc_code AS code
FROM stock_docs ANTI JOIN doc_lines USING (doc_id)
UNION ALL
SELECT 'lot_without_movements', lot_id, lot_code FROM lots ANTI JOIN stock USING (lot_id)
UNION ALL
SELECT 'lot_without_receipt', lot_id, lot_code
FROM lots SEMI JOIN stock USING (lot_id) ANTI JOIN (FROM stock WHERE qty > 0) USING (lot_id)
UNION ALL
SELECT DISTINCT 'owner_without_reservations', owner_id, NULL::VARCHAR
FROM reservation_owners ANTI JOIN (FROM movements WHERE movement_type = 26) USING (owner_id)
WHERE owner_id IS NOT NULL
UNION ALL
SELECT 'unused_product', product_id, product_code
FROM products ANTI JOIN lots USING (product_id) ANTI JOIN doc_lines USING (product_id)
    ANTI JOIN movements USING (product_id)
UNION ALL
SELECT 'unused_warehouse', warehouse_id, warehouse_code FROM warehouses ANTI JOIN lots USING (warehouse_id)
