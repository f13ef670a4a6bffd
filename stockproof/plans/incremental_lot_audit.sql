WITH ceilings AS (
    SELECT run_date, (SELECT max(lot_id) FROM lots WHERE lot_date <= run_date) AS ceiling_id
    FROM unnest(['2023-09-30', '2023-10-31', '2023-11-30', '2023-12-31', '2024-01-30']::DATE[]) dates(run_date)
), runs AS (
    SELECT *, (SELECT greatest(0, max(e.ceiling_id)) FROM ceilings e WHERE e.run_date < c.run_date) AS floor_id
    FROM ceilings c
)
SELECT lot_id, run_date, floor_id, current_value::DECIMAL(38, 6) - initial_value AS drift
FROM (${drifted_lots})
JOIN runs ON lot_id > floor_id AND lot_id <= ceiling_id
