WITH digest AS (SELECT * FROM (${audit_digest}) WHERE should_notify)
SELECT 2 + row_number() OVER (ORDER BY check_no, entity_id, note_id NULLS FIRST) AS line_no,
       if(note_id IS NULL, 'finding', 'note') AS kind, check_no, entity_id, note_id, message AS text
FROM (${audit_findings})
UNION ALL SELECT 1, 'subject', NULL, NULL, NULL, subject FROM digest
UNION ALL SELECT 2, 'caveat', NULL, NULL, NULL, caveat FROM digest
