WITH parents AS (
    SELECT o_orderkey AS order_key, if(abs(o_totalprice) < 1e12, o_totalprice, NULL)::VARCHAR::DECIMAL(38, 2) AS total
    FROM orders
), children AS (
    SELECT l_orderkey AS order_key, count(*) AS size,
           sum(if(abs(l_extendedprice) < 1e12, l_extendedprice, NULL)::VARCHAR::DECIMAL(38, 2)) AS total
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT order_key,
       CASE WHEN c.size IS NULL THEN 'no_children' WHEN p.order_key IS NULL THEN 'no_parent'
           ELSE 'total_differs' END AS rule,
       coalesce(c.size, 0) AS child_count, p.total AS parent_total, c.total AS child_total,
       c.total - p.total AS difference
FROM parents p
FULL JOIN children c USING (order_key)
WHERE c.size IS NULL OR p.order_key IS NULL OR c.total <> p.total
