WITH found AS (FROM (${full_history_audit}) WHERE check_no <= 2)
SELECT lot_id, if(check_no = 1, 'drift', 'mispriced') AS kind, entity_id AS item_id, doc_id, finding_date FROM found
UNION ALL
SELECT lot_id, 'correction', movement_id, NULL, NULL FROM (${correction_movements}) SEMI JOIN found USING (lot_id)
