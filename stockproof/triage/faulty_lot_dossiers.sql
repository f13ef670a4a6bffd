WITH faulty AS (
    SELECT lot_id, bool_or(check_no = 1) AS value_drift,
           coalesce(list(entity_id ORDER BY entity_id) FILTER (check_no = 2), []) AS mispriced_ids,
           list_sort(list_distinct(list(doc_id))) AS doc_ids,
           min(finding_date) FILTER (check_no = 2) AS first_mispriced_on
    FROM (${full_history_audit})
    WHERE check_no <= 2
    GROUP BY lot_id
)
SELECT lot_id, value_drift, mispriced_ids, doc_ids,
       ARRAY(SELECT movement_id FROM (${correction_movements}) c WHERE c.lot_id = f.lot_id ORDER BY 1)
           AS correction_ids,
       first_mispriced_on, issue_count,
       CASE WHEN issue_count = 0 THEN 'before_first_issue' WHEN on_hand_qty > 0 THEN 'in_use'
           ELSE 'used_up' END AS stage
FROM faulty f
JOIN lots USING (lot_id),
LATERAL (SELECT count(*) AS issue_count FROM (${stock_movements}) m WHERE m.lot_id = f.lot_id AND m.qty < 0)
