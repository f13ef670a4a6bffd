WITH used AS (
    SELECT string_split(trim(doc_code, ' '), '/')[-1]::BIGINT AS number, min(doc_id) AS first_doc,
           max(doc_id) AS last_doc
    FROM stock_docs
    WHERE regexp_matches(doc_code, '/[0-9]{1,18} *$')
    GROUP BY number
)
SELECT number + 1 AS first_missing, lead(number) OVER w - 1 AS last_missing,
       lead(number) OVER w - number - 1 AS missing_count, last_doc AS doc_before, lead(first_doc) OVER w AS doc_after
FROM used
WINDOW w AS (ORDER BY number)
QUALIFY missing_count > 0
