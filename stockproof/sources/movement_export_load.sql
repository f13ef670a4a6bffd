WITH split AS (
    SELECT record_id, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_text, ';')] AS f FROM movement_export
), typed AS (
    SELECT record_id, f,
           try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS movement_id,
           try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS INT) AS movement_type,
           try_cast(regexp_extract(f[3], '^-?[0-9]+$') AS INT) AS movement_subtype,
           try_cast(regexp_extract(f[4], '^-?[0-9]+$') AS INT) AS flags,
           try_cast(regexp_extract(f[5], '^-?[0-9]+$') AS BIGINT) AS owner_id,
           try_cast(regexp_extract(f[6], '^-?[0-9]+$') AS BIGINT) AS lot_id,
           try_cast(regexp_extract(f[7], '^-?[0-9]+$') AS BIGINT) AS product_id,
           if(f[8] >= '0001', try_cast(regexp_extract(f[8], '^\d{4}-\d\d-\d\d$') AS DATE), NULL) AS movement_date,
           try_cast(regexp_extract(replace(f[9], ',', '.'), '^-?\d{1,12}(\.\d{1,6})?$') AS DECIMAL(18, 6)) AS qty,
           try_cast(regexp_extract(replace(f[10], ',', '.'), '^-?\d{1,12}(\.\d{1,6})?$') AS DECIMAL(18, 6)) AS amount
    FROM split
), readable AS (
    SELECT * EXCLUDE (f)
    FROM typed
    WHERE len(f) = 10
      AND movement_id IS NOT NULL
      AND [field IS NULL FOR field IN f] = [
          movement_id IS NULL, movement_type IS NULL, movement_subtype IS NULL, flags IS NULL, owner_id IS NULL,
          lot_id IS NULL, product_id IS NULL, movement_date IS NULL, qty IS NULL, amount IS NULL
      ]
)
SELECT record_id,
       CASE WHEN f IS NULL OR len(f) <> 10 THEN 'bad_shape'
            WHEN f[1] = 'movement_id' THEN 'header'
            WHEN movement_id IS NULL THEN 'bad_value'
            WHEN record_id < max(record_id) OVER (PARTITION BY movement_id) THEN 'superseded'
            ELSE 'loaded' END AS status,
       readable.* EXCLUDE (record_id)
FROM split
LEFT JOIN readable USING (record_id)
