WITH RECURSIVE links AS (${transfer_links}), reached(lot_id, origin_lot_id, hops) USING KEY (lot_id, origin_lot_id) AS (
    SELECT target, source, 1 FROM links WHERE source NOT IN (SELECT target FROM links)
    UNION ALL
    SELECT DISTINCT target, r.origin_lot_id, r.hops + 1
    FROM reached r
    JOIN links ON source = r.lot_id
    ANTI JOIN recurring.reached seen ON seen.lot_id = target AND seen.origin_lot_id = r.origin_lot_id
)
SELECT r.*, lot_code AS origin_code, lot_date AS origin_date
FROM reached r
LEFT JOIN lots l ON l.lot_id = r.origin_lot_id
