SELECT l.*, d.doc_code, d.doc_date
FROM (${lines_with_totals}) l
JOIN stock_docs d USING (doc_id)
WHERE l.movement_count = 0
  AND (abs(l.qty) > 0.0001 OR abs(l.unit_price) > 0.001)
  AND l.flags & 4096 = 0
  AND d.doc_subtype <> 0
