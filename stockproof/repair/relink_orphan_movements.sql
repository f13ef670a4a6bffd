WITH strays AS (
    SELECT *, row_number() OVER (PARTITION BY product, day, size, worth ORDER BY owner_id) AS place
    FROM (
        SELECT owner_id, count(*) AS movement_count, min(product_id) AS product, min(movement_date) AS day,
               round(sum(qty), 3) AS size, round(sum(amount), 2) AS worth
        FROM (${stock_movements}) ANTI JOIN doc_lines ON line_id = owner_id
        WHERE owner_id IS NOT NULL
        GROUP BY owner_id
    )
), bare AS (
    SELECT *, row_number() OVER (PARTITION BY product, day, size, worth ORDER BY line_id) AS place
    FROM (
        SELECT line_id, product_id AS product, line_date AS day, round(qty, 3) AS size, round(net_value, 2) AS worth
        FROM (${lines_with_totals})
        WHERE movement_count = 0
    )
)
SELECT owner_id, movement_count, count(line_id) AS candidates,
       min(line_id) FILTER (bare.place = strays.place) AS line_id
FROM strays
LEFT JOIN bare USING (product, day, size, worth)
GROUP BY owner_id, movement_count
