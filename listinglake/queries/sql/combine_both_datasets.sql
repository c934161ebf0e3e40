WITH ${rows}
SELECT dataset,
       (SELECT count(*) FROM inputs i WHERE i.dataset = d.dataset) AS files_read,
       (SELECT count(*) FROM input_rows r WHERE r.dataset = d.dataset) AS rows_before,
       (SELECT count(*) FROM history h WHERE h.dataset = d.dataset) AS rows_after,
       (SELECT count(*) FROM file_lines JOIN inputs i USING (file_id)
        WHERE i.dataset = d.dataset AND line_kind = 'broken') AS broken_lines,
       (SELECT count(DISTINCT column_name) FROM positions JOIN inputs i USING (file_id)
        WHERE i.dataset = d.dataset) AS columns_written
FROM (VALUES ('sold'), ('listings')) d(dataset)
