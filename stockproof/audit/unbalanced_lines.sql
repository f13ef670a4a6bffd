SELECT * FROM (${lines_with_totals}) WHERE line_type <> 1 AND round(moved_amount, 2) <> round(net_value, 2)
