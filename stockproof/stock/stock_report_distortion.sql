WITH gaps AS (
    SELECT product_id, as_of AS day, sum(round(price_error, 2)) AS gap
    FROM (${priced_movements})
    JOIN (FROM (${nights}) UNION ALL SELECT DATE '2023-08-31') ON movement_date > as_of
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, min(day) AS first_distorted, max(day) AS last_distorted, count(*)::INT AS distorted_days,
       last(day ORDER BY abs(gap), day) AS worst_day, last(gap ORDER BY abs(gap), day) AS worst_gap
FROM gaps
WHERE abs(gap) > 1
GROUP BY product_id
