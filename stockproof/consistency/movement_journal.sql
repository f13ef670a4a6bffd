SELECT movement_id, movement_date,
       CASE movement_type WHEN 37 THEN 'line' WHEN 26 THEN 'reservation' ELSE 'other' END AS owner_kind,
       CASE movement_type
           WHEN 37 THEN EXISTS (FROM doc_lines WHERE line_id = m.owner_id)
           WHEN 26 THEN EXISTS (FROM reservation_owners o WHERE o.owner_id = m.owner_id) END AS owner_found,
       if(movement_type = 37,
          (SELECT doc_code FROM doc_lines JOIN stock_docs USING (doc_id) WHERE line_id = m.owner_id), NULL) AS doc_code,
       lot_code, warehouse_code, product_code, m.qty, amount,
       amount::DOUBLE / nullif(m.qty, 0)::DOUBLE AS movement_price
FROM movements m
LEFT JOIN products USING (product_id)
LEFT JOIN lots USING (lot_id)
LEFT JOIN warehouses USING (warehouse_id)
