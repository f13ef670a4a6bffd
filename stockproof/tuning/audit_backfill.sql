WITH nights AS (${line_id_cutoffs}), kept(as_of, check_no, entity_id) AS (
    SELECT as_of, 1, lot_id FROM nights JOIN (${drifted_lots}) ON lot_date <= as_of AND lot_id > 0
    UNION ALL
    SELECT as_of, 2, movement_id FROM nights JOIN (${mispriced_movements}) ON movement_date BETWEEN since AND as_of
    UNION ALL
    SELECT as_of, 3, line_id FROM nights JOIN (${unposted_lines}) ON doc_date BETWEEN since AND as_of
    UNION ALL
    SELECT as_of, 4, line_id FROM nights JOIN (${unbalanced_lines}) ON line_date <= as_of AND line_id > cutoff_line_id
    UNION ALL
    SELECT as_of, 5, movement_id FROM nights JOIN (${ownerless_reservations}) ON movement_date <= as_of
)
SELECT as_of, check_no, count(entity_id) AS findings, count(*) FILTER (as_of = first_night) AS first_time
FROM (SELECT as_of, unnest([1, 2, 3, 4, 5]) AS check_no FROM nights)
LEFT JOIN (SELECT *, min(as_of) OVER (PARTITION BY check_no, entity_id) AS first_night FROM kept)
    USING (as_of, check_no)
GROUP BY as_of, check_no
