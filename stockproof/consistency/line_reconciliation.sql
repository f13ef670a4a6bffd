SELECT line_id, movement_count, moved_qty, moved_amount,
       round(moved_amount - net_value, 2)::DECIMAL(38, 2) AS difference,
       CASE WHEN movement_count = 0 THEN 'no_movements'
            WHEN line_type = 1 THEN 'exempt'
            WHEN moved_qty IS NULL OR moved_amount IS NULL OR qty IS NULL OR net_value IS NULL THEN 'unknown'
            WHEN round(moved_amount, 2) <> round(net_value, 2)
                THEN if(round(moved_qty, 3) <> round(qty, 3), 'both_differ', 'value_differs')
            ELSE if(round(moved_qty, 3) <> round(qty, 3), 'qty_differs', 'balanced') END AS status
FROM (${lines_with_totals})
