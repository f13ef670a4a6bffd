WITH all_rows(table_name, id, day, money) AS (
    SELECT 'lots', lot_id, lot_date, current_value FROM lots
    UNION ALL SELECT 'movements', movement_id, movement_date, amount FROM movements
    UNION ALL SELECT 'stock_docs', doc_id, doc_date, NULL FROM stock_docs
    UNION ALL SELECT 'doc_lines', line_id, line_date, net_value FROM doc_lines
    UNION ALL SELECT 'line_index', line_id, line_date, NULL FROM line_index
    UNION ALL SELECT 'products', product_id, NULL, NULL FROM products
    UNION ALL SELECT 'warehouses', warehouse_id, NULL, NULL FROM warehouses
    UNION ALL SELECT 'reservation_owners', owner_id, NULL, NULL FROM reservation_owners
)
SELECT t.table_name, count(r.table_name) AS row_count, count(r.table_name) - count(id) AS null_ids,
       count(DISTINCT id) AS distinct_ids, min(day) AS first_date, max(day) AS last_date, sum(money) AS control_total
FROM unnest(['lots', 'movements', 'stock_docs', 'doc_lines', 'line_index', 'products', 'warehouses',
             'reservation_owners']) t(table_name)
LEFT JOIN all_rows r ON r.table_name = t.table_name
GROUP BY t.table_name
