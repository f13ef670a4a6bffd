-- Each row version holds from its own tick until the next; the ledger's rows hold from before all changes.
WITH versions AS (
    SELECT *, lead(tick, 1, 1e30::HUGEINT) OVER w AS until, lag(line_id) OVER w AS old_line_id
    FROM (
        SELECT DISTINCT 'line' AS source, line_id AS row_id, 2 * change_id::HUGEINT AS tick, change_id, op, changed_at,
               line_id, NULL::DECIMAL(18, 6) AS moved, if(op = 'delete', NULL, net_value) AS booked
        FROM line_changes
        UNION ALL
        SELECT DISTINCT 'movement', movement_id, 2 * change_id::HUGEINT + 1, change_id, op, changed_at,
               if(movement_type = 37, owner_id, NULL), if(op = 'delete', NULL, amount), NULL::DECIMAL(18, 6)
        FROM movement_changes
        UNION ALL
        SELECT 'line', line_id, -1e30::HUGEINT, NULL, NULL, NULL, line_id, NULL, net_value FROM doc_lines
        UNION ALL
        SELECT 'movement', movement_id, -1e30::HUGEINT, NULL, NULL, NULL, owner_id, amount, NULL
        FROM (${stock_movements})
    )
    WINDOW w AS (PARTITION BY source, row_id ORDER BY tick)
), touches AS (
    SELECT DISTINCT unnest([line_id, old_line_id]) AS line_id, tick, change_id, source, op, changed_at
    FROM versions
    WHERE op IS NOT NULL
), gaps AS (
    SELECT t.*,
           round(coalesce(sum(moved) FILTER (v.tick < t.tick AND t.tick <= until), 0), 2)
               - round(coalesce(sum(booked) FILTER (v.tick < t.tick AND t.tick <= until), 0), 2) AS gap_before,
           round(coalesce(sum(moved) FILTER (v.tick <= t.tick AND t.tick < until), 0), 2)
               - round(coalesce(sum(booked) FILTER (v.tick <= t.tick AND t.tick < until), 0), 2) AS gap_after
    FROM touches t
    JOIN versions v ON v.line_id = t.line_id
    GROUP BY ALL
)
SELECT line_id, change_id, source, op, changed_at, final_gap
FROM (SELECT *, arg_max(gap_after, tick) OVER (PARTITION BY line_id) AS final_gap FROM gaps)
WHERE final_gap <> 0 AND gap_before = 0 AND gap_after <> 0
QUALIFY tick = max(tick) OVER (PARTITION BY line_id)
