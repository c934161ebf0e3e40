WITH ${lines},
sizes AS (
    SELECT dataset, file_id, inputs.file_name, count(line_id) AS size,
           sum(count(line_id)) OVER (PARTITION BY dataset) AS total
    FROM inputs LEFT JOIN input_rows USING (dataset, file_id)
    GROUP BY dataset, file_id, inputs.file_name
),
firsts AS (
    SELECT dataset, column_name, file_name, place, total, count(*) OVER same_column AS files_with,
           (sum(size) OVER same_column)::bigint AS rows_with
    FROM sizes JOIN positions USING (file_id)
    WINDOW same_column AS (PARTITION BY dataset, column_name)
    QUALIFY file_name = min(file_name) OVER same_column
)
SELECT dataset, column_name,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name, place)::int AS column_position,
       file_name AS first_file, files_with, rows_with, (total - rows_with)::bigint AS rows_padded
FROM firsts
