WITH RECURSIVE found AS (
    SELECT *, row_number() OVER (ORDER BY check_no, entity_id) AS n FROM (${full_history_audit})
), related AS (
    SELECT a.n AS one, b.n AS other FROM found a JOIN found b USING (lot_id)
    UNION
    SELECT a.n, b.n FROM found a JOIN found b USING (doc_id)
), reach(n, member) AS (
    SELECT n, n FROM found
    UNION
    SELECT n, other FROM reach JOIN related ON one = member
)
SELECT f.check_no, f.entity_id, arg_min(m.check_no, m.n) AS case_check_no, arg_min(m.entity_id, m.n) AS case_entity_id,
       count(*) AS case_size, sum(m.exposure) AS case_exposure
FROM found f
JOIN reach r ON r.n = f.n
JOIN found m ON m.n = r.member
GROUP BY f.check_no, f.entity_id
