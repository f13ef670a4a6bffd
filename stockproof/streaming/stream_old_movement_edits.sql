WITH placed AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE - movement_date > 3 AS is_old,
           to_timestamp(900 * (floor(epoch_us(changed_at) / 900000000) - unnest([0, 1, 2, 3]))) AS window_start
    FROM (SELECT DISTINCT * FROM movement_changes WHERE movement_type = 37)
)
SELECT window_start, count(*) AS change_count, count(*) FILTER (is_old) AS old_changes,
       count(*) FILTER (is_old AND op = 'delete') AS old_deletes,
       coalesce(sum(abs(amount)) FILTER (is_old), 0) AS old_amount, min(movement_date) FILTER (is_old) AS oldest_date
FROM placed
GROUP BY window_start
