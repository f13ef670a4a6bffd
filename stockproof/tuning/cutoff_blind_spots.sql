SELECT line_id, if(line_date >= DATE '2024-01-27', 'date_only', 'id_only') AS side, line_date,
       line_id IN (SELECT line_id FROM (${unbalanced_lines})) AS mismatched
FROM doc_lines
WHERE (line_id > (${line_id_cutoff})) <> coalesce(line_date >= DATE '2024-01-27', false)
