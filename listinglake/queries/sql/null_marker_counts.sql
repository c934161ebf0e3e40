WITH ${lines}
SELECT dataset, column_name, cell AS marker, count(*) AS cell_count,
       count(DISTINCT file_id) AS file_count
FROM row_cells JOIN inputs USING (file_id) WHERE text IS NULL GROUP BY ALL
