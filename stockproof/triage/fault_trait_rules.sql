WITH used AS (
    SELECT line_id IN (SELECT entity_id FROM (${full_history_audit}) WHERE check_no IN (3, 4)) AS faulty,
           list_sort(list_filter(
               ['subtype=' || doc_subtype, 'type=' || line_type, 'flags=' || flags, 'product=' || product_id,
                'day=' || line_date, if(count(*) OVER (PARTITION BY doc_id) > 20, 'size=long', 'size=short')],
               lambda trait: trait IS NOT NULL)) AS own
    FROM doc_lines
    JOIN stock_docs USING (doc_id)
), overall AS (
    SELECT count(*) AS all_lines, count(*) FILTER (faulty) AS all_faulty FROM used
), counted AS (
    SELECT array_to_string(list_filter(own, lambda trait, place: (mask >> (place - 1)) & 1 = 1), '&') AS traits,
           count(*) AS line_count, count(*) FILTER (faulty) AS faulty_lines
    FROM (SELECT *, unnest(range(1, 1 << len(own))) AS mask FROM used)
    WHERE bit_count(mask) <= 3
    GROUP BY traits
)
SELECT counted.*, faulty_lines * all_lines / (line_count * all_faulty) AS lift
FROM counted
JOIN overall ON faulty_lines * 1000 >= all_faulty AND faulty_lines * all_lines >= 2 * line_count * all_faulty
WHERE faulty_lines >= 3
