SELECT * FROM (${audit_findings})
UNION ALL
SELECT 6, 'cancelled_with_stock', line_id, NULL, product_code,
       concat('Cancelled line ', line_id, ' for product ', translate(product_code, chr(13) || chr(10), '  '),
              ' moved stock.')
FROM (${lines_with_totals})
WHERE movement_count > 0 AND doc_id IN (SELECT doc_id FROM stock_docs WHERE doc_subtype = 0)
UNION ALL
SELECT 7, 'kit_with_stock', line_id, NULL, product_code,
       concat('Kit line ', line_id, ' for product ', translate(product_code, chr(13) || chr(10), '  '), ' moved stock.')
FROM (${lines_with_totals})
WHERE movement_count > 0 AND flags & 4096 <> 0
