WITH judged AS (
    SELECT *, abs(price_error) > price_tolerance * abs(qty::DECIMAL(19, 6)) AS found
    FROM unnest([0, 0.9, 5]::DECIMAL(18, 6)[]) bands(qty_band)
    JOIN unnest([0.01, 0.05, 0.1, 0.2, 0.5, 1, 5]::DECIMAL(18, 6)[]) tolerances(price_tolerance) ON true
    LEFT JOIN (FROM (${priced_movements}) WHERE price_error IS NOT NULL) ON abs(qty) > qty_band
)
SELECT qty_band, price_tolerance, count(movement_id) AS tested, count(*) FILTER (found) AS findings,
       count(DISTINCT lot_id) FILTER (found) AS lot_count,
       count(*) FILTER (found AND lot_id IN (SELECT lot_id FROM (${correction_movements}))) AS on_corrected_lots,
       coalesce(sum(round(abs(price_error), 2)) FILTER (found), 0) AS exposure
FROM judged
GROUP BY qty_band, price_tolerance
