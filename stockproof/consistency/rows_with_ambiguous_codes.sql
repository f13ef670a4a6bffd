WITH coded(table_name, row_id, code) AS (
    SELECT 'products', product_id, product_code FROM products
    UNION ALL SELECT 'stock_docs', doc_id, doc_code FROM stock_docs
    UNION ALL SELECT 'lots', lot_id, lot_code FROM lots
    UNION ALL SELECT 'warehouses', warehouse_id, warehouse_code FROM warehouses
)
SELECT table_name, lower(trim(regexp_replace(code, '[ \t\r\n]+', ' ', 'g'), ' ')) AS plain_code, code, row_id
FROM coded
QUALIFY plain_code <> '' AND count(*) OVER (PARTITION BY table_name, plain_code) > 1
