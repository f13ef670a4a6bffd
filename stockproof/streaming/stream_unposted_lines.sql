SELECT DISTINCT change_id, line_id, doc_id, changed_at
FROM line_changes l
WHERE op = 'insert' AND flags & 4096 = 0 AND (abs(qty) > 0.0001 OR abs(unit_price) > 0.001)
  AND NOT EXISTS (
      FROM movement_changes m
      WHERE m.op = 'insert' AND m.movement_type = 37 AND m.owner_id = l.line_id
        AND m.changed_at BETWEEN l.changed_at - INTERVAL 10 MINUTES AND l.changed_at + INTERVAL 10 MINUTES
  )
