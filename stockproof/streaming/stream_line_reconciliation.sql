WITH later_lines AS (${edited_lines}), later_movements AS (${movement_changes_merge})
SELECT line_id, net_value, moved_amount, round(moved_amount - net_value, 2)::DECIMAL(38, 2) AS difference
FROM (WITH doc_lines AS (FROM later_lines), movements AS (FROM later_movements) FROM (${unbalanced_lines}))
