SELECT grouping(check_no, month, warehouse_id)::INT AS level, check_no, month, warehouse_id,
       count(*) AS findings, count(DISTINCT f.product_id) AS product_count, coalesce(sum(exposure), 0) AS exposure
FROM (SELECT *, strftime(finding_date, '%Y-%m') AS month FROM (${full_history_audit})) f
LEFT JOIN lots USING (lot_id)
GROUP BY CUBE (check_no, month, warehouse_id)
