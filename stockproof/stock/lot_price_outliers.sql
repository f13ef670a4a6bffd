WITH centred AS (
    SELECT lot_id, product_id, unit_price, quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_id) AS median_price
    FROM lots
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
), measured AS (
    SELECT *, abs(unit_price::DECIMAL(38, 6) - median_price) AS distance FROM centred
)
SELECT * EXCLUDE (distance), quantile_disc(distance, 0.5) OVER w AS spread, count(*) OVER w AS peers
FROM measured
WINDOW w AS (PARTITION BY product_id)
QUALIFY peers >= 5 AND distance > 0.2 AND distance > 10 * spread
