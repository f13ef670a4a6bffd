SELECT l.*, t.*
FROM doc_lines l, LATERAL (
    SELECT count(*) AS movement_count, sum(m.qty) AS moved_qty, sum(m.amount) AS moved_amount
    FROM (${stock_movements}) m
    WHERE m.owner_id = l.line_id
) t
