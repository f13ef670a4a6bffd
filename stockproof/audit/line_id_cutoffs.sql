SELECT *, (SELECT coalesce(min(line_id), 0) FROM line_index WHERE line_date = n.previous_date) AS cutoff_line_id
FROM (
    SELECT as_of, as_of - 3 AS since,
           (SELECT max(line_date) FROM line_index WHERE line_date < as_of - 3) AS previous_date
    FROM (${nights})
) n
