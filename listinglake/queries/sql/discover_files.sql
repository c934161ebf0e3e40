WITH ${files},
ordered AS (
    SELECT file_id, file_month,
           row_number() OVER (PARTITION BY dataset ORDER BY file_name)::int AS read_order
    FROM inputs
)
SELECT folder, s.file_name,
       CASE WHEN folder != 'raw' THEN 'other_folder' WHEN dataset IS NULL THEN 'other_name'
            WHEN read_order IS NULL THEN 'derived' ELSE 'input' END AS verdict,
       dataset, read_order, ordered.file_month AS month_label
FROM snapshot_files s LEFT JOIN files USING (file_id) LEFT JOIN ordered USING (file_id)
