SELECT coalesce(min(line_id), 0) AS cutoff_line_id FROM line_index WHERE line_date = (${previous_activity_date})
