WITH found AS (SELECT check_no, entity_id FROM (${audit_findings}) WHERE note_id IS NULL),
own AS (FROM found JOIN movements ON check_no IN (2, 5) AND movement_id = entity_id),
lines AS (
    FROM found JOIN doc_lines ON check_no IN (3, 4) AND line_id = entity_id
    UNION ALL SELECT check_no, entity_id, l.* FROM own JOIN doc_lines l ON check_no = 2 AND line_id = owner_id),
moved AS (
    FROM own
    UNION ALL FROM found JOIN (${stock_movements}) ON check_no = 1 AND lot_id = entity_id
    UNION ALL FROM found JOIN (${stock_movements}) ON check_no IN (3, 4) AND owner_id = entity_id)
SELECT check_no, entity_id, 'lots' AS table_name, lot_id AS row_id, lot_date AS row_date, qty, current_value AS value
FROM (SELECT check_no, entity_id, lot_id FROM own UNION ALL SELECT *, entity_id FROM found WHERE check_no = 1)
JOIN lots USING (lot_id)
UNION ALL SELECT check_no, entity_id, 'movements', movement_id, movement_date, qty, amount FROM moved
UNION ALL SELECT check_no, entity_id, 'doc_lines', line_id, line_date, qty, net_value FROM lines
UNION ALL SELECT check_no, entity_id, 'stock_docs', doc_id, doc_date, NULL, NULL FROM lines JOIN stock_docs USING (doc_id)
