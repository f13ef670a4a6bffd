SELECT movement_id AS correction_id, lot_id,
       (SELECT doc_code FROM doc_lines JOIN stock_docs USING (doc_id) WHERE line_id = c.owner_id)
           AS correction_doc_code,
       amount AS correction_amount,
       (SELECT unit_price FROM doc_lines WHERE line_id = c.owner_id) AS correction_price
FROM (${correction_movements}) c
