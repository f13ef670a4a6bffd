SELECT table_name, plain_code,
       count(*) AS row_count, count(DISTINCT code) AS spellings, list(row_id ORDER BY row_id) AS row_ids
FROM (${rows_with_ambiguous_codes})
GROUP BY table_name, plain_code
