WITH daily AS (
    SELECT warehouse_id, movement_date, count(*) AS tested,
           count(*) FILTER (abs(price_error) > 0.2 * abs(qty::DECIMAL(19, 6))) AS mispriced
    FROM (${priced_movements})
    WHERE abs(qty) > 0.9 AND price_error IS NOT NULL
    GROUP BY ALL
), based AS (
    SELECT d.*, sum(b.tested)::BIGINT AS base_tested, sum(b.mispriced)::BIGINT AS base_mispriced,
           (sum(b.mispriced) + 1) / (sum(b.tested) + 2) AS p
    FROM daily d
    JOIN daily b ON b.warehouse_id = d.warehouse_id AND d.movement_date - b.movement_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (p), (mispriced - tested * p) / sqrt(tested * p * (1 - p)) AS z
FROM based
WHERE mispriced >= 3 AND z > 3
