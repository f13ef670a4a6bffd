SELECT product_id, as_of AS stock_date,
       coalesce(sum(qty) FILTER (movement_date = as_of AND qty > 0), 0) AS qty_in,
       coalesce(sum(-qty) FILTER (movement_date = as_of AND qty < 0), 0) AS qty_out,
       coalesce(sum(qty), 0) AS closing_qty,
       coalesce(sum(amount), 0) AS closing_value
FROM (${stock_movements})
JOIN (${nights}) ON movement_date <= as_of
WHERE product_id IS NOT NULL
GROUP BY product_id, as_of
