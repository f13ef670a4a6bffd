SELECT m.*, c.* EXCLUDE (lot_id)
FROM (${issue_price_mismatches}) m
LEFT JOIN (${lot_price_corrections}) c ON c.lot_id = m.lot_id
