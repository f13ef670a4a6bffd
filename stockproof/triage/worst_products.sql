WITH totals AS (
    SELECT strftime(finding_date, '%Y-%m') AS month, product_id,
           count(*) AS findings, count(DISTINCT check_no)::INT AS checks, sum(exposure) AS exposure
    FROM (${full_history_audit})
    WHERE finding_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY exposure DESC, findings DESC, product_id))::INT AS rank,
       product_id, product_code, findings, checks, exposure,
       exposure::DOUBLE / nullif(sum(exposure) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM totals
LEFT JOIN products USING (product_id)
QUALIFY rank <= 10
