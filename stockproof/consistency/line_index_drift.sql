SELECT coalesce(l.line_id, i.line_id) AS line_id,
       CASE WHEN count(i.line_id) = 0 THEN 'not_indexed'
            WHEN count(l.line_id) = 0 THEN 'no_line'
            WHEN bool_or(i.line_date IS DISTINCT FROM l.line_date) THEN 'wrong_date'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(i.line_id) AS entries, l.line_date, min(i.line_date) AS first_indexed, max(i.line_date) AS last_indexed
FROM doc_lines l
FULL JOIN line_index i ON i.line_id = l.line_id
GROUP BY 1, l.line_date
HAVING problem IS NOT NULL
