WITH later_lines AS (${edited_lines}), later_movements AS (${movement_changes_merge}), patterns AS (
    SELECT line_id, string_agg(op, '>' ORDER BY change_id) AS pattern
    FROM (SELECT DISTINCT * FROM line_changes)
    GROUP BY line_id
), outcomes AS (
    SELECT pattern, coalesce(b.gap, 0) = 0 AS was_sound, coalesce(a.gap, 0) = 0 AS is_sound
    FROM patterns
    LEFT JOIN (${line_gaps}) b USING (line_id)
    LEFT JOIN (WITH doc_lines AS (FROM later_lines), movements AS (FROM later_movements) FROM (${line_gaps})) a
        USING (line_id)
)
SELECT pattern, count(*) AS line_count, count(*) FILTER (was_sound) AS sound_before,
       count(*) FILTER (was_sound AND NOT is_sound) AS newly_broken,
       count(*) FILTER (is_sound AND NOT was_sound) AS repaired,
       newly_broken / nullif(sound_before, 0) AS break_rate
FROM outcomes
GROUP BY pattern
