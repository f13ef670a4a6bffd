WITH used AS (
    FROM doc_lines WHERE line_date <= DATE '2024-01-30'
), markers AS (
    SELECT line_date AS day, quantile_disc(line_id, 0.5) AS marker FROM used GROUP BY line_date
), lags AS (
    SELECT net_value, greatest((SELECT max(day) FROM markers WHERE marker <= line_id) - line_date, 0)::INT AS lag_days
    FROM used
)
SELECT lag_days, count(*) AS line_count, coalesce(sum(abs(net_value)), 0) AS gross_value,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS covered_share
FROM lags
GROUP BY lag_days
