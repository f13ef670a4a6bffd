WITH ranked AS (
    SELECT *, min(movement_id) OVER copies AS original_id, (row_number() OVER copies - 1)::INT AS copy_no
    FROM (${stock_movements})
    WHERE owner_id IS NOT NULL
    WINDOW copies AS (
        PARTITION BY movement_subtype, flags, owner_id, lot_id, product_id, movement_date, qty, amount
        ORDER BY movement_id
    )
), sums AS (
    SELECT owner_id, round(sum(amount), 2) AS whole, round(sum(amount) FILTER (copy_no = 0), 2) AS cleaned
    FROM ranked
    GROUP BY owner_id
)
SELECT movement_id, original_id, copy_no, owner_id AS line_id, amount,
       coalesce(round(net_value, 2) <> whole AND round(net_value, 2) = cleaned, false) AS explains_line
FROM ranked
JOIN sums USING (owner_id)
LEFT JOIN doc_lines l ON l.line_id = owner_id
WHERE copy_no > 0
