SELECT max(line_date) AS previous_date FROM line_index WHERE line_date < DATE '2024-01-27'
