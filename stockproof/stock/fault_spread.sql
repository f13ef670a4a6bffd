WITH RECURSIVE links AS (${transfer_links}), reached(lot_id, hops, seed_lot_id) USING KEY (lot_id) AS (
    SELECT DISTINCT lot_id, 0, lot_id FROM (${full_history_audit}) WHERE check_no <= 2
    UNION ALL
    SELECT target, min(r.hops) + 1, min(r.seed_lot_id)
    FROM reached r
    JOIN links ON source = r.lot_id
    ANTI JOIN recurring.reached seen ON seen.lot_id = target
    GROUP BY target
)
SELECT r.lot_id, hops, seed_lot_id, count(movement_id) AS issue_count, coalesce(sum(abs(amount)), 0) AS issued_value
FROM reached r
LEFT JOIN (FROM (${stock_movements}) WHERE qty < 0) m ON m.lot_id = r.lot_id
GROUP BY ALL
