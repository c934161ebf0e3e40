WITH ${files}
SELECT dataset, file_name, count(line_id) AS line_count
FROM inputs LEFT JOIN snapshot_lines USING (file_id) GROUP BY ALL
