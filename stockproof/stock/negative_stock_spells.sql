WITH balances AS (
    SELECT DISTINCT lot_id, movement_date AS day,
           round(sum(qty) OVER (PARTITION BY lot_id ORDER BY movement_date), 3)::DECIMAL(38, 6) AS balance
    FROM (${stock_movements})
    WHERE lot_id IS NOT NULL AND movement_date IS NOT NULL AND qty IS NOT NULL
), marked AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER w AS spell, lead(day) OVER w AS next_day
    FROM balances
    WINDOW w AS (PARTITION BY lot_id ORDER BY day)
)
SELECT lot_id, min(day) AS start_date, last(next_day ORDER BY day) AS recovered_on,
       min(balance) AS lowest_qty, first(day ORDER BY balance, day) AS lowest_on
FROM marked
WHERE balance < 0
GROUP BY lot_id, spell
