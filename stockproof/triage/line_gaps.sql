SELECT line_id, round(coalesce(moved, 0), 2) - round(coalesce(net_value, 0), 2) AS gap
FROM doc_lines
FULL JOIN (SELECT owner_id AS line_id, sum(amount) AS moved FROM (${stock_movements}) GROUP BY owner_id) USING (line_id)
