WITH compared AS (
    SELECT movement_id, o.movement_id IS NULL AS only_new, n.movement_id IS NULL AS only_old, n.movement_date,
           concat_ws(',',
               if(o.movement_type IS DISTINCT FROM n.movement_type, 'movement_type', NULL),
               if(o.movement_subtype IS DISTINCT FROM n.movement_subtype, 'movement_subtype', NULL),
               if(o.flags IS DISTINCT FROM n.flags, 'flags', NULL),
               if(o.owner_id IS DISTINCT FROM n.owner_id, 'owner_id', NULL),
               if(o.lot_id IS DISTINCT FROM n.lot_id, 'lot_id', NULL),
               if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
               if(o.movement_date IS DISTINCT FROM n.movement_date, 'movement_date', NULL),
               if(o.qty IS DISTINCT FROM n.qty, 'qty', NULL),
               if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL)) AS differing,
           coalesce(n.qty, 0)::DECIMAL(38, 6) - coalesce(o.qty, 0) AS qty_change,
           coalesce(n.amount, 0)::DECIMAL(38, 6) - coalesce(o.amount, 0) AS amount_change
    FROM (FROM (${movement_export_load}) WHERE status = 'loaded') o
    FULL JOIN movements n USING (movement_id)
)
SELECT movement_id, CASE WHEN only_old THEN 'deleted' WHEN only_new THEN 'added' ELSE 'edited' END AS change,
       if(only_old OR only_new, NULL, differing) AS changed_columns, qty_change, amount_change
FROM compared
WHERE only_old OR if(only_new, strftime(movement_date, '%Y-%m') = '2023-09', differing <> '')
