WITH ${lines},
shapes AS (
    SELECT dataset, file_name, column_name, text,
           regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS bigint) IS NOT NULL AS is_whole,
           ${is_number} AS is_number, lower(text) IN ('true', 'false') AS is_flag
    FROM inputs JOIN positions USING (file_id) LEFT JOIN row_cells USING (file_id, column_name)
),
inferred AS (
    SELECT dataset, file_name, column_name, count(text) AS value_count,
           CASE count(text) WHEN 0 THEN 'string'
                WHEN count(*) FILTER (is_whole) THEN 'bigint'
                WHEN count(*) FILTER (is_number) THEN 'double'
                WHEN count(*) FILTER (is_flag) THEN 'boolean' ELSE 'string' END AS type_name
    FROM shapes GROUP BY dataset, column_name, ROLLUP (file_name)
)
SELECT dataset, f.file_name, column_name, f.value_count, f.type_name AS file_type,
       d.type_name AS dataset_type
FROM inferred f JOIN inferred d USING (dataset, column_name)
WHERE f.file_name IS NOT NULL AND d.file_name IS NULL
