SELECT 'Suspected faults in the warehouse ledger main ledger' AS subject,
       'Not every finding is a fault: price corrections can cause false alarms on movements booked before them.'
           AS caveat,
       count(*) - count(note_id) AS finding_count,
       count(note_id) AS note_count,
       count(*) > 0 AS should_notify
FROM (${audit_findings})
