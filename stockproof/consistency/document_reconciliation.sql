SELECT doc_id, doc_code, count(*) AS line_count, count(gap) AS tested_lines, count(nullif(gap, 0)) AS off_lines,
       sum(gap) AS net_gap, sum(abs(gap)) AS gross_gap,
       first(line_id ORDER BY abs(gap) DESC NULLS LAST, line_id) AS worst_line_id,
       if(sum(gap) = 0, 'offsetting', 'unbalanced') AS verdict
FROM (
    SELECT *, if(line_type <> 1, round(moved_amount, 2) - round(net_value, 2), NULL) AS gap
    FROM (${lines_with_totals})
)
JOIN stock_docs USING (doc_id)
GROUP BY doc_id, doc_code
HAVING off_lines > 0
