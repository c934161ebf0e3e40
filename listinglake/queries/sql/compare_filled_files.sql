WITH ${lines},
last_rows AS (
    SELECT file_id, text AS key, max(line_id) AS line_id
    FROM row_cells WHERE column_name = 'ListingKey' AND text IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT d.file_name, d.file_id, o.file_id AS original_id
    FROM files d JOIN files o ON o.file_name = split_part(d.file_name, '_filled', 1) || '.csv'
    WHERE d.dataset IS NOT NULL AND contains(d.file_name, '_filled')
),
matches AS (
    SELECT p.file_id, d.line_id AS new_line, o.line_id AS old_line
    FROM pairs p JOIN last_rows d USING (file_id)
    JOIN last_rows o ON o.file_id = original_id AND o.key = d.key
)
SELECT file_name, p.column_name, count(new_line) AS matched_keys,
       count(n.text) FILTER (o.text IS NULL) AS cells_filled,
       count(o.text) FILTER (n.text IS NULL) AS cells_cleared,
       count(*) FILTER (o.text != n.text) AS cells_changed
FROM pairs JOIN positions p USING (file_id) LEFT JOIN matches USING (file_id)
LEFT JOIN row_cells n ON n.line_id = new_line AND n.column_name = p.column_name
LEFT JOIN row_cells o ON o.line_id = old_line AND o.column_name = p.column_name
WHERE place = first_place GROUP BY ALL
