WITH stock AS (${stock_movements}), pairs(rule, row_id, own_value, parent_value) AS (
    SELECT 'movement_lot_product', movement_id, m.product_id::VARCHAR, l.product_id::VARCHAR
    FROM stock m JOIN lots l USING (lot_id)
    UNION ALL
    SELECT 'movement_line_product', movement_id, m.product_id::VARCHAR, l.product_id::VARCHAR
    FROM stock m JOIN doc_lines l ON line_id = owner_id
    UNION ALL
    SELECT 'movement_line_date', movement_id, movement_date::VARCHAR, line_date::VARCHAR
    FROM stock JOIN doc_lines ON line_id = owner_id
    UNION ALL
    SELECT 'line_doc_date', line_id, line_date::VARCHAR, doc_date::VARCHAR FROM doc_lines JOIN stock_docs USING (doc_id)
    UNION ALL
    SELECT 'line_product_code', line_id, l.product_code, p.product_code
    FROM doc_lines l JOIN products p USING (product_id)
)
SELECT * FROM pairs WHERE own_value <> parent_value
