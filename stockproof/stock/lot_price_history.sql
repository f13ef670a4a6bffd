-- Decimals divide as doubles in this dialect, so the opening price is rounded in whole millionths.
WITH dated AS (
    SELECT *, coalesce(movement_subtype = 89 AND flags IN (16, 20), false) AS is_correction,
           (amount::DECIMAL(30, 6) * 1000000)::HUGEINT AS a, (qty::DECIMAL(30, 6) * 1000000)::HUGEINT AS q
    FROM (${stock_movements})
    WHERE lot_id IS NOT NULL AND movement_date IS NOT NULL
), events AS (
    SELECT lot_id, movement_id, movement_date, is_correction,
           (sign(a) * ((2000000 * abs(a) + q) // (2 * q)))::DECIMAL(31, 0) * 0.000001 AS price
    FROM dated
    WHERE NOT is_correction AND qty > 0 AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY movement_date, movement_id) = 1
    UNION ALL
    SELECT lot_id, movement_id, movement_date, is_correction, unit_price
    FROM dated JOIN doc_lines ON line_id = owner_id
    WHERE is_correction AND unit_price IS NOT NULL
)
SELECT lot_id, (row_number() OVER w)::INT AS version, movement_id, price::DECIMAL(38, 6) AS price, is_correction,
       movement_date AS valid_from, lead(movement_date) OVER w AS valid_to
FROM events
WINDOW w AS (PARTITION BY lot_id ORDER BY movement_date, movement_id)
