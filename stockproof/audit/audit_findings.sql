-- chr(1) marks the end of each figure, so that one pass can trim the zeros beyond its second decimal.
SELECT check_no, check_name, entity_id, note_id, product_code,
       translate(regexp_replace(message, '0{0,4}\x01', '', 'g'), chr(13) || chr(10), '  ') AS message
FROM (
    SELECT 1 AS check_no, 'lot_value_drift' AS check_name, lot_id AS entity_id, NULL::BIGINT AS note_id, product_code,
           concat('Lot ', lot_code, ' (id ', lot_id, ', dated ', lot_date, ') of product ', product_code,
                  ' in warehouse ', warehouse_code, ' is untouched, yet its value went from ', initial_value, chr(1),
                  ' to ', current_value, chr(1), '.') AS message
    FROM (${lot_value_drift})
    UNION ALL
    SELECT 2, 'issue_price_mismatches', movement_id, NULL, product_code,
           concat('Movement ', movement_id, ' of product ', product_code, ' on document ', doc_code, ' is priced at ',
                  movement_price::VARCHAR::DECIMAL(38, 6), chr(1), ', while its lot ', lot_code, ' (id ', lot_id,
                  ', dated ', lot_date, ') costs ', lot_price, chr(1), '.')
    FROM (${issue_price_mismatches})
    UNION ALL
    SELECT 2, 'issue_price_mismatches', movement_id, correction_id, product_code,
           concat('Possible explanation: correction ', correction_doc_code, ' changed the lot''s value by ',
                  correction_amount, chr(1), ' and set its price to ', correction_price, chr(1), '.')
    FROM (${price_mismatches_with_corrections})
    WHERE correction_id IS NOT NULL
    UNION ALL
    SELECT 3, 'lines_without_movements', line_id, NULL, product_code,
           concat('Line ', line_id, ' for product ', product_code, ' on document ', doc_code, ' of ', doc_date,
                  ' moved no stock.')
    FROM (${lines_without_movements})
    UNION ALL
    SELECT 4, 'line_value_mismatches', line_id, NULL, product_code,
           concat('The movements of line ', line_id, ' for product ', product_code, ' on document ', doc_code, ' of ',
                  line_date, ' differ from its value by ', difference, '.')
    FROM (${line_value_mismatches})
    UNION ALL
    SELECT 5, 'dangling_reservations', movement_id, NULL, product_code,
           concat('Reservation ', movement_id, ' holds product ', product_code, ' in lot ', lot_code, ' for nobody.')
    FROM (${dangling_reservations})
)
