WITH repaired AS (
    SELECT movement_id, round(qty::DECIMAL(19, 6) * lot_price, 2)::DECIMAL(38, 6) AS new_amount
    FROM (${mispriced_movements}) ANTI JOIN (${correction_movements}) USING (lot_id)
    WHERE qty < 0
), after_repair AS (
    SELECT *, coalesce(new_amount, amount) AS final_amount
    FROM (${stock_movements}) LEFT JOIN repaired USING (movement_id)
), journal(table_name, row_id, old_value, new_value) AS (
    SELECT 'movements', movement_id, amount::DECIMAL(38, 6), final_amount FROM after_repair
    UNION ALL
    SELECT 'doc_lines', line_id, net_value, sum(final_amount)
    FROM doc_lines JOIN after_repair ON owner_id = line_id
    WHERE line_type <> 1
    GROUP BY line_id, net_value
    HAVING count(new_amount) > 0
    UNION ALL
    SELECT 'lots', lot_id, current_value, sum(final_amount)
    FROM lots JOIN after_repair USING (lot_id)
    GROUP BY lot_id, current_value
    HAVING count(new_amount) > 0
)
SELECT * FROM journal WHERE old_value IS DISTINCT FROM new_value
